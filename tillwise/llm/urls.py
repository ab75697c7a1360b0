"""URL filter: explicit rules first, gradient-boosted trees on lexical features for the rest.

A rule names a host and the start of a path; it covers subdomains, and the
longest fitting rule wins. URLs that a rule decides are labelled URLs, and a
bounded sample of them trains the trees that judge every other URL. Features
are lexical: length, depth, digit ratio, entropy, parameter counts, and how
often URLs with the same last host label or first path part are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most labelled URLs that training reads.
TRAINING_ROWS = 10_000
FEATURES = ["length", "host_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "has_suffix", "ending_rate", "section_rate"]
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-._/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host ends at the first / ? or # and has its ASCII capitals lowered."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host/path) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later, longer rules come to stand in front
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, rule).otherwise(found)
    return found


def _lexical(pages: DataFrame) -> DataFrame:
    """Feature columns that need nothing but the URL."""
    url = F.lower(F.coalesce("url", F.lit("")))
    length = F.greatest(F.length(url), F.lit(1))
    counts = F.array(*[F.length(url) - F.length(F.replace(url, F.lit(c))) for c in _SYMBOLS])
    shares = F.filter(F.transform(counts, lambda n: n / length), lambda share: share > 0)
    return pages.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "host_labels": F.regexp_count("host", F.lit(r"[^.]+")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")), "hyphens": F.regexp_count("host", F.lit("-")),
        "has_suffix": F.col("path").rlike(r"\.[A-Za-z0-9]+$").cast("int"),
        "_ending": F.regexp_extract("host", r"[^.]*$", 0), "_section": F.regexp_extract("path", "^/([^/]*)", 1)})


def _rates(labelled: DataFrame, key: str, name: str) -> DataFrame:
    """How often URLs with one value of ``key`` are blocked, drawn towards one half where few are known."""
    return labelled.groupBy(key).agg(((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias(name))


def judge_urls(pages: DataFrame, rules: dict[str, str], rows: int = TRAINING_ROWS) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page's URL.

    ``rules`` maps host/path rules to verdicts. A null URL, or one without
    ``://``, has an empty host and path, so no rule fits and the trees judge it.
    If the rules label no URL, or all alike, there is nothing to learn and the
    rest is allowed. Repeated rows are judged alike; no rows give no rows.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    pages = _lexical(pages.withColumn("_ruled", ruled))
    labelled = (pages.filter(F.col("_ruled").isNotNull()).withColumn("label", (F.col("_ruled") == "block").cast("double"))
                .orderBy(F.xxhash64("url"), "url", "page_id").limit(rows).drop("page_id", "rule", "_ruled").cache())
    kinds = labelled.select("label").distinct().count()
    # The rates have at most one row per sampled URL.
    endings, sections = _rates(labelled, "_ending", "ending_rate"), _rates(labelled, "_section", "section_rate")

    def vectors(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(endings), "_ending", "left").join(F.broadcast(sections), "_section", "left")
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(df.fillna(
            0.5, ["ending_rate", "section_rate"]))

    if kinds < 2:
        labelled.unpersist()
        return pages.select("page_id", "host", "path", "rule", F.coalesce("_ruled", F.lit("allow")).alias("verdict"))
    model: GBTClassificationModel = GBTClassifier(
        featuresCol="_features", labelCol="label", maxIter=10, maxDepth=4, maxBins=32, seed=5).fit(vectors(labelled))
    labelled.unpersist()
    judged = model.transform(vectors(pages))
    blocked = vector_to_array("probability")[1] >= 0.5
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("_ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
