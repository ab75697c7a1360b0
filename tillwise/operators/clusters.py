"""Connected components of applications linked by shared contact keys.

Applications are numbered in the order of their file and line, so that all
further work moves integers instead of names and addresses. A contact key
(normalised e-mail, valid mobile) that several applications share is stood for
by the first of them, and an application with two such keys links their two
representatives. Only these links enter the search for components. In every
round of it each node merges into one of its neighbours, chosen by a hash that
changes from round to round. Links inside merged nodes vanish, so the graph
shrinks by a constant share per round, whatever its shape, and all rounds
together cost little more than the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.applications import mobile_valid
from tillwise.functions.text import strip_ws
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.keys import assign_consecutive_ids
from tillwise.session import scratch_path

MAX_BROADCAST_FILES = 200_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contact_keys(applications: DataFrame) -> DataFrame:
    """source_file, line_no, email and mobile of every application with a contact key; a key that is no valid one is null."""
    email = F.lower(strip_ws(F.col("email")))
    mobile = F.when(mobile_valid(F.col("mobile_no")), strip_ws(F.col("mobile_no")).cast("int"))
    return (applications.select("source_file", "line_no", F.when(email.rlike(r"(?s)^.+@.+\z"), email).alias("email"),
                                mobile.alias("mobile"))
            .filter("email IS NOT NULL OR mobile IS NOT NULL"))


def shared_key_links(nodes: DataFrame, key: str) -> DataFrame:
    """(node, first) for every node whose ``key`` other nodes share; first is the smallest of them."""
    held = nodes.select("node", key).filter(F.col(key).isNotNull())
    shared = held.groupBy(key).agg(F.min("node").alias("first"), F.max("node").alias("_last")).filter("first < _last")
    return held.join(shared, key).select("node", "first")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b) between different integers; label is one node of its component."""
    rounds: list[DataFrame] = []
    links = _stored(links.select("a", "b").distinct(), "cluster-links")
    while not links.isEmpty():
        rank = lambda node: F.xxhash64(node, F.lit(len(rounds)))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", rank("b")).alias("head"))
        heads = _stored(nearest.select("node", F.when(rank("head") < rank("node"), F.col("head"))
                                       .otherwise(F.col("node")).alias("head")), "cluster-heads")
        rounds.append(heads)
        merged = (links.join(heads.select(F.col("node").alias("a"), F.col("head").alias("_a")), "a")
                  .join(heads.select(F.col("node").alias("b"), F.col("head").alias("_b")), "b").filter("_a != _b"))
        links = _stored(merged.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(),
                        "cluster-links")
    if not rounds:
        return links.toDF("node", "label")
    labels = rounds.pop().toDF("node", "label")
    for heads in reversed(rounds):  # a head that was merged later has the label of the node it went to
        later = labels.select(F.col("node").alias("head"), "label")
        labels = _stored(heads.join(later, "head", "left").select("node", F.coalesce("label", "head").alias("label")),
                         "cluster-labels")
    return labels


def repeat_applicant_clusters(applications: DataFrame) -> DataFrame:
    """Applications in clusters of two or more, with the cluster's smallest member and size."""
    keyed = _stored(contact_keys(applications), "cluster-keys")
    files = _stored(assign_consecutive_ids(keyed.select("source_file").distinct(), ["source_file"], 0, "file_no"), "cluster-files")
    files = broadcast_if_small(files, MAX_BROADCAST_FILES)
    nodes = keyed.join(files, "source_file").select((F.shiftleft("file_no", 32) + F.col("line_no")).alias("node"), "email", "mobile")
    held = shared_key_links(nodes, "email").union(shared_key_links(nodes, "mobile"))
    members = _stored(held.groupBy("node").agg(F.array_sort(F.collect_set("first")).alias("firsts")), "cluster-members")
    first: Column = F.col("firsts")[0]
    links = members.select(first.alias("a"), F.explode("firsts").alias("b")).filter("a < b")
    labels = connected_components(links).withColumnRenamed("node", "first")
    labelled = _stored(members.select("node", first.alias("first")).join(labels, "first", "left")
                       .select("node", F.coalesce("label", "first").alias("label")), "cluster-labelled")
    sizes = labelled.groupBy("label").agg(F.min("node").alias("smallest"), F.count(F.lit(1)).alias("size"))

    # The line is the signed lower half of a node's number, the file the rest.
    line_no = lambda node: F.shiftright(F.shiftleft(node, 32), 32).cast("int")
    file_no = lambda node: F.shiftright(F.col(node) - line_no(node), 32)
    named = (labelled.join(sizes, "label")
             .select(file_no("node").alias("file_no"), line_no("node").alias("line_no"), file_no("smallest").alias("_file"),
                     line_no("smallest").alias("_line"), "size")
             .join(files, "file_no")
             .join(files.select(F.col("file_no").alias("_file"), F.col("source_file").alias("_name")), "_file"))
    return named.select("source_file", "line_no", F.concat("_name", F.lit("#"), F.col("_line").cast("string")).alias("cluster"),
                        "size")
