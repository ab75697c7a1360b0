"""Binary files of token ids, each id in the fewest bits that hold the vocabulary.

A file is a sequence of blocks and an index. A block holds the ids of some whole
documents side by side, lowest bit first, so eight ids fill exactly as many bytes
as an id has bits, and numpy packs and unpacks a block column by column. The index
is an Arrow table with one row per document: its id, the byte at which its block
starts, the ids before it in that block, and its own number of ids. Any document
can thus be read alone. The file ends with the index's size, the bits per id and a
mark.

Documents are range-partitioned and sorted by id, and every task writes its range
straight to shared storage. Files have unique names and count only once they are
listed in the table that the job returns, so a repeated task leaves at most an
unlisted file behind.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.staging import stage
from tillwise.llm.words import slices

MARK = b"TOKN"
_ENDING = struct.Struct("<QI4s")
#: A task starts a new file once the current one holds so many ids.
FILE_IDS = 2**28
SLICE_BYTES = 4_000_000
#: A Python worker keeps the ids of about so many pieces of text, also between its tasks, then starts afresh.
KNOWN_PIECES = 1_000_000
PIECES_AT_ONCE = 20_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits side by side, filled up with zeros to a multiple of eight ids; ``bits`` is at most 32."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.ravel()[: len(ids)] = ids
    packed = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for k in range(first, (i * bits + bits - 1) // 8 + 1):
            packed[:, k] |= (value >> np.uint64(8 * (k - first))).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """All ids of some packed bytes, the zeros that fill up the last eight included."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    ids = np.empty((len(packed), 8), "<u4")
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for k in range(first, (i * bits + bits - 1) // 8 + 1):
            value |= packed[:, k].astype(np.uint64) << np.uint64(8 * (k - first))
        ids[:, i] = (value >> np.uint64(shift)) & np.uint64(2**bits - 1)
    return ids.ravel()


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class TextEncoder:
    """Encodes whole texts by encoding every distinct piece of them only once.

    A byte-level tokenizer without a normalizer always starts a token at a space
    that has a visible character on either side, and at a stop or line break after
    a letter, so texts may be cut there without changing their ids. Texts of other
    tokenizers are not cut.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        settings = json.loads(tokenizer_json)
        splitter = settings["pre_tokenizer"] or {}
        self._cuts = (settings["normalizer"] is None and splitter.get("type") == "ByteLevel"
                      and splitter["use_regex"] and not splitter["add_prefix_space"])
        self._stops = np.zeros(256, bool)
        self._stops[list(set(b"\n.,;:!?") - set("".join(t["content"] for t in settings["added_tokens"]).encode()))] = True
        marks = [t for t in settings["added_tokens"] if t["special"] and not
                 (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])]
        self._mark, self._mark_id = (marks[0]["content"], marks[0]["id"]) if marks and self._cuts else ("", None)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._forget()
        self.bits = max(self._tokenizer.get_vocab_size() - 1, end_id).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, the end id after each, and the number of ids of every text."""
        texts = texts.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, bool)
        if self._cuts:
            visible = (data > 32) & (data < 127)
            cut[1:-2] = (data[1:-1] == 32) & (visible[:-2] | visible[2:])
            cut[1:-1] |= self._stops[data[1:]] & _LETTER[data[:-1]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        places = self._learn(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        ends = np.searchsorted(bounds, offsets[1:])  # the pieces before the end of each text
        places = np.insert(places, ends, 0)
        sizes = np.diff(self._bounds)[places]
        before = np.cumsum(sizes) - sizes
        ids = self._ids[np.repeat(self._bounds[places] - before, sizes) + np.arange(sizes.sum())]
        return ids, np.diff(np.append(before, len(ids))[ends + np.arange(1, len(ends) + 1)], prepend=0)

    def _forget(self) -> None:
        """Keep the ids of no piece; place 0 holds the end id."""
        self._places: dict[str, int] = {}
        self._ids, self._bounds = np.array([self._end_id], np.uint32), np.array([0, 1])

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each of some distinct pieces are kept."""
        if len(self._places) > KNOWN_PIECES:
            self._forget()
        places = np.fromiter(map(self._places.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(places < 0)
        new = [pieces[i] for i in unknown.tolist()]
        places[unknown] = np.arange(len(self._places) + 1, len(self._places) + 1 + len(new))
        self._places.update(zip(new, places[unknown].tolist(), strict=True))
        found = [self._encode_pieces(new[i : i + PIECES_AT_ONCE]) for i in range(0, len(new), PIECES_AT_ONCE)]
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in found)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(sizes for _, sizes in found)])
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(sizes))
        return places

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and the number of ids of each."""
        if self._mark and not any(self._mark in piece for piece in pieces):
            # A special token stands alone, so between the pieces of one long text it keeps them apart.
            text = self._mark.join([*pieces, ""])
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self._mark_id)
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        each = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), np.uint32), np.array([len(ids) for ids in each], np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    """The encoder of this Python worker, which it keeps between its tasks."""
    return TextEncoder(tokenizer_json, end_id)


class _Writer:
    def __init__(self, folder: str, name: str, bits: int):
        files, path = _open(folder)
        files.create_dir(path)
        self.path, self.ids = f"{folder}/{name}", 0
        self._bits, self._documents = bits, []
        self._out = files.open_output_stream(f"{path}/{name}")

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Write one block."""
        block = np.full(len(lengths), self._out.tell())
        self._out.write(pack_ids(ids, self._bits))
        self._documents.append(pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(block), pa.array(np.cumsum(lengths) - lengths), pa.array(lengths)],
            ["doc_id", "block", "skip", "length"]))
        self.ids += len(ids)

    def close(self) -> None:
        start = self._out.tell()
        with pa.ipc.new_stream(self._out, self._documents[0].schema,
                               options=pa.ipc.IpcWriteOptions(compression="zstd")) as index:
            for batch in self._documents:
                index.write_batch(batch)
        self._out.write(_ENDING.pack(self._out.tell() - start, self._bits, MARK))
        self._out.close()


class TokenFile:
    """One file, read block by block or document by document."""

    def __init__(self, path: str):
        files, path = _open(path)
        self._file = files.open_input_file(path)
        end = self._file.size() - _ENDING.size
        size, self.bits, mark = _ENDING.unpack(self._file.read_at(_ENDING.size, end))
        if mark != MARK:
            raise ValueError(f"{path} is not a complete file of token ids")
        self.documents = pa.ipc.open_stream(self._file.read_at(size, end - size)).read_all()

    def ids(self, row: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``stop`` of the document in one row of ``documents``; nothing else is read."""
        block, skip, length = (self.documents[c][row].as_py() for c in ("block", "skip", "length"))
        first, last = skip + start, skip + min(length, length if stop is None else stop)
        data = self._file.read_at((-(-last // 8) - first // 8) * self.bits, block + first // 8 * self.bits)
        return unpack_ids(data, self.bits)[first % 8 : first % 8 + last - first]

    def blocks(self) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """The documents and the ids of every block in turn."""
        for batch in self.documents.to_batches():  # a block's documents are one batch of the index
            ids = int(batch["skip"][-1].as_py() + batch["length"][-1].as_py())
            data = self._file.read_at(-(-ids // 8) * self.bits, batch["block"][0].as_py())
            yield batch, unpack_ids(data, self.bits)[:ids]


def _write(folder: str, tokenizer_json: str, end_id: int,
           file_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), []
        for batch in slices(batches, size=min(SLICE_BYTES, file_ids)):
            if not written or written[-1].ids >= file_ids:
                if written:
                    written[-1].close()
                written.append(_Writer(folder, f"{part:06}-{len(written):04}-{uuid.uuid4().hex}.tokens", encoder.bits))
            written[-1].add(batch.column("doc_id"), *encoder.encode(batch.column("text")))
        if written:
            written[-1].close()
            yield pa.RecordBatch.from_pydict({"part": [part] * len(written), "number": list(range(len(written))),
                                              "path": [w.path for w in written], "ids": [w.ids for w in written]})
    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Write the ids of all texts in order of doc_id; the table (path, ids, before) of the files written.

    ``before`` counts the ids in all earlier files. A null text counts as an
    empty one: its end id alone. Null doc_ids come first, and repeated rows are
    written each time. No rows give no files. Other columns are not read.
    """
    write = _write(folder, Path(tokenizer_path).read_text("utf-8"), end_id, file_ids)
    files = stage(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                  .mapInArrow(write, "part long, number long, path string, ids long"), "token-files")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", "ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            at = file["before"]
            for documents, ids in TokenFile(file["path"]).blocks():
                ends = documents["skip"].to_numpy() + documents["length"].to_numpy()
                stored = pa.Array.from_buffers(pa.large_binary(), len(ends),
                                               [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [documents["doc_id"], pa.array(at + documents["skip"].to_numpy()), documents["length"],
                     stored.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                at += len(ids)


def read_token_files(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the listed files, one task per file.

    ``start`` counts the ids of all earlier documents; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    return files.repartition(max(1, files.count())).mapInArrow(
        _read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
