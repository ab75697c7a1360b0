"""Concatenate and cut: pack token sequences into fixed windows without padding.

All documents form one long stream of token ids, each followed by an end id.
Partitions record where each document starts in their own part of the stream; a
prefix sum over one total per partition turns that into a global offset. The
stream is cut every ``window`` ids, and a document that crosses a boundary gives
one piece on each side of it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.staging import stage
from tillwise.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 1
WINDOW = 2048


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_pair_encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Encode a text to ids; the end-of-text string is a token of its own after the ranks."""
    encoding = tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _tokenize(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, total = byte_pair_encoder(ranks), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [np.append(encode(text or ""), END_ID).astype("<u4") for text in batch.column("text").to_pylist()]
            ends = total + np.cumsum([len(x) for x in ids])
            starts = np.concatenate([[total], ends[:-1]])
            total = int(ends[-1])
            # Ids below 65536 are kept in two bytes each.
            narrow = [x.astype("<u2").tobytes() if x.max() < 2**16 else x.tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(ends),
                 pa.array(narrow, pa.binary())], ["doc_id", "part", "start", "end", "ids"])
    return run


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, lengths = (batch.column(c).to_numpy() for c in ("first", "doc_tokens"))
            pieces = (first + lengths - 1) // window - first // window + 1
            row = np.repeat(np.arange(len(first)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row] // window
            begin = np.maximum(sequence * window, first[row])
            length = np.minimum((sequence + 1) * window, first[row] + lengths[row]) - begin
            start = begin - first[row]
            stored, ids, at = batch.column("ids"), np.zeros(0, "<u4"), -1
            piece_ids = []
            for i, s, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True):
                if i != at:
                    at, raw = i, stored[i].as_buffer()
                    ids = np.frombuffer(raw, "<u2" if raw.size == 2 * lengths[i] else "<u4").astype("<u4")
                piece_ids.append(ids[s : s + n].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array(piece_ids, pa.binary()), pa.array(lengths[row]), pa.array(sequence),
                 pa.array(begin - sequence * window)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], window: int = WINDOW) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of all documents.

    ``ids`` holds little-endian unsigned 32-bit token ids. A null or empty text
    is packed as its end id alone, and repeated rows are packed each time. Every
    sequence but the last is full. No rows give no rows. Columns other than
    doc_id and text are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = stage(docs.select("doc_id", "text").mapInArrow(
        _tokenize(ranks), f"doc_id {id_type}, part int, start long, end long, ids binary"), "pack-tokens")
    # One row per partition of the input, so this window and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.max("end").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    placed = tokens.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("start")).alias("first"), (F.col("end") - F.col("start")).alias("doc_tokens"),
        "ids")
    return placed.mapInArrow(_cut(window), f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                           "sequence_id long, offset long")
