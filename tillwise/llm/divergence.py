"""How the vocabulary of every source differs from its language's other sources.

Tasks count the distinct terms of their own texts exactly and write them once,
spelling included. From then on rows are grouped by a 64-bit digest of the term, so
no spelling is shuffled while the terms of enough documents are found. For these
few, the first and last spelling of every digest are looked up: where they differ,
several terms share the digest and are counted apart by their spelling. Otherwise
spellings are joined back only for the terms that the result lists.

Two sources are compared by smoothed term frequencies p and q in parts of
1,000,000,000: a term adds (p - q)^2 / (p + q), rounded down. All arithmetic is in
integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.staging import stage
from tillwise.llm.words import slices

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: A task merges its counts whenever it holds so many rows, and passes them on if they stay as many.
HELD_ROWS = 1_000_000

_TERM = np.zeros(256, bool)  # a term consists of Latin letters and of all characters beyond ASCII
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]
_KEYS = ["lang", "source", "term"]


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, A to Z in lower case, and the number of terms of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    inside = _TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    bounds = np.append(np.cumsum(inside)[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.diff(np.searchsorted(starts, offsets - offsets[0]))


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    terms, counts = _terms(batch.column("text"))
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
    labels = pa.array([f"{len(g['lang'])}:{g['lang']}{g['source']}" for g in groups.to_pylist()]).dictionary_encode()
    group = labels.indices.to_numpy()
    first = np.unique(group, return_index=True)[1]
    width = max(1, len(terms.dictionary))
    # One entry for each term of each document, then one for each term of each group.
    found, times = np.unique(np.repeat(np.arange(len(counts)), counts) * width + terms.indices.to_numpy(), return_counts=True)
    entries, place = np.unique(group[found // width] * width + found % width, return_inverse=True)
    rows = pa.array(first[entries // width])
    return pa.table({"lang": batch.column("lang").take(rows), "source": batch.column("source").take(rows),
                     "term": terms.dictionary.take(pa.array(entries % width)).cast(pa.string()),
                     "occurrences": np.bincount(place, times, len(entries)).astype(np.int64),
                     "documents": np.bincount(place, minlength=len(entries))})


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(_KEYS).aggregate([("occurrences", "sum"), ("documents", "sum")])
    return merged.select([*_KEYS, "occurrences_sum", "documents_sum"]).rename_columns([*_KEYS, "occurrences", "documents"])


def _count(held_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in slices(batches):
            held.append(_count_slice(batch))
            if sum(table.num_rows for table in held) > held_rows:
                held = [_merge(held)]
                if held[0].num_rows > held_rows // 2:
                    yield from held.pop().to_batches(100_000)
        if held:
            yield from _merge(held).to_batches(100_000)
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the differences of all pairs of a language's sources over the terms of this task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("shares")
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            total = sums.setdefault(lang.as_py(), np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(shares.shape[1]):
                difference = shares - shares[:, i : i + 1]
                total[i] += (difference * difference // (shares + shares[:, i : i + 1])).sum(0)
    for lang, total in sums.items():
        i, j = (~np.eye(len(total), dtype=bool)).nonzero()
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(i), pa.string()), "i": i, "j": j, "value": total[i, j]})


def _share(count: str, total: str) -> str:
    """SQL for a smoothed frequency in parts of a thousand million, exact for counts of any size."""
    return f"1 + (cast({count} as decimal(20, 0)) + 2) * 1000000000 div (cast({total} as decimal(20, 0)) + 2 * kept)"


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                  digest: Callable[[Column], Column] = F.xxhash64, held_rows: int = HELD_ROWS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by their difference over all
    terms that ``least_documents`` of the language's documents hold; part ``term``
    ranks the ``top`` terms that the source uses more than its language does. Ties
    follow the UTF-8 order of the items. Null texts, languages and sources count as
    empty strings, and repeated rows count each time. A source without terms is
    compared with the others all the same. No rows give no rows. Other columns are
    not read. A task's memory grows with the square of a language's number of
    sources, as the result does.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = stage(docs.mapInArrow(
        _count(held_rows), "lang string, source string, term string, occurrences long, documents long"), "term-counts")
    counted = counted.withColumn("digest", digest(F.col("term")))
    frequent = stage(counted.groupBy("lang", "digest").agg(F.sum("documents").alias("n"))
                     .filter(F.col("n") >= least_documents).select("lang", "digest"), "frequent-digests")
    counted = counted.join(frequent, ["lang", "digest"], "left_semi")
    spelled = stage(counted.groupBy("lang", "digest").agg(F.min("term").alias("first"), F.max("term").alias("last")), "spellings")
    shared = spelled.filter("first < last").select("lang", "digest", F.lit(True).alias("shared"))
    terms = (counted.join(shared, ["lang", "digest"], "left").withColumn("spelling", F.expr("if(shared, term, null)"))
             .groupBy("lang", "digest", "spelling", "source")
             .agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
             .groupBy("lang", "digest", "spelling")
             .agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"),  # one entry per source
                  F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .filter(F.col("documents") >= least_documents))
    terms = stage(terms, "kept-terms")

    used = terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").groupBy("lang")
               .agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources")))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    langs = stage(sources.join(kept, "lang", "left"), "language-sources")
    shares = stage(terms.join(langs, "lang").select(
        "lang", "digest", "spelling", "counts", "sources", F.expr(_share("n", "lang_total")).alias("q"),
        F.expr(f"transform(sources, s -> {_share('coalesce(try_element_at(counts, s.source), 0)', 's.total')})").alias("shares")),
        "term-shares")

    sums = (shares.select("lang", "shares").mapInArrow(_compare, "lang string, i long, j long, value long")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("i", "own"))
             .select("lang", "i", F.col("own.source").alias("source"), F.posexplode("sources").alias("j", "other"))
             .filter("i != j").join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    own = Window.partitionBy("lang", "source")
    term = ["lang", "digest", "spelling", "counts", "q"]
    best = (shares.select(*term, F.explode(F.expr("arrays_zip(sources.source, shares)")).alias("s"))
            .select(*term, F.col("s.source").alias("source"), F.col("s.shares").alias("p"))
            .filter("p > q and map_contains_key(counts, source)")
            .select("lang", "digest", "spelling", "source", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
            .withColumn("rank", F.rank().over(own.orderBy(F.desc("value")))).filter(F.col("rank") <= top))
    best = best.join(spelled, ["lang", "digest"]).select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("spelling", "first").alias("item"), "value")
    ranked = pairs.unionByName(best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
