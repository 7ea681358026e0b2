"""Token ids of a corpus in binary files that store every id in as few bits as the vocabulary needs.

A file holds blocks of up to ``BLOCK_IDS`` ids, then the byte offset of every
block, then a trailer (:data:`TRAILER`).  In a block, each 64 ids take
``bits`` little-endian 64-bit words, the ids one after the other from the
lowest bit up; the last group is filled up with zeros.  So numpy unpacks a
whole block with 64 vector operations, and any id can be reached by reading
one block.

Files are numbered in ascending order of document id.  An index beside them
holds the place of every document.  A task streams its documents into one
file under a name of its own and renames it at the end, so a repeated task
replaces equal content.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.packing import encoder
from wordtally.llm.warc import _file

VOCABULARY_IDS = 50_257
END_OF_DOCUMENT = 0
GROUP = 64
BLOCK_IDS = 1 << 16
# Number of ids, number of blocks, bits per id, mark of the format.
TRAILER = struct.Struct("<QQII")
MARK = 0x31444954  # "TID1"

# Bytes of ids that a reading task hands on at once, but for a longer single document.
BATCH_BYTES = 16 << 20

INDEX = "file int, doc_id long, first long, n_tokens long"


def bits_for(vocabulary_ids: int) -> int:
    """The bits that hold every id below ``vocabulary_ids``."""
    return max(1, (vocabulary_ids - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), bits + 1), "<u8")
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids in ``data``, with the zeros that fill up the last group."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    ids = np.empty((len(words), GROUP), "<u4")
    mask = np.uint64((1 << bits) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        own = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            own = own | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = own & mask
    return ids.reshape(-1)


class Writer:
    """Writes ids to an open binary stream, block by block."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.count = out, bits, 0
        self._held: list[np.ndarray] = []
        self._waiting, self._at, self._offsets = 0, 0, []

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._held.append(ids)
        self._waiting += len(ids)
        if self._waiting >= BLOCK_IDS:
            waiting = np.concatenate(self._held)
            whole = len(waiting) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(waiting[i:i + BLOCK_IDS])
            self._held, self._waiting = [waiting[whole:]], len(waiting) - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.out.write(data)
        self._offsets.append(self._at)
        self._at += len(data)

    def finish(self) -> None:
        if self._waiting:
            self._block(np.concatenate(self._held))
        self.out.write(np.array(self._offsets, "<u8").tobytes())
        self.out.write(TRAILER.pack(self.count, len(self._offsets), self.bits, MARK))


class Reader:
    """Random access to the ids of one file, open as a seekable Arrow file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        self.count, blocks, self.bits, mark = TRAILER.unpack(source.read_at(TRAILER.size, size - TRAILER.size))
        if mark != MARK:
            raise ValueError("not a file of packed token ids")
        table = size - TRAILER.size - 8 * blocks
        self._offsets = [*np.frombuffer(source.read_at(8 * blocks, table), "<u8").tolist(), table]
        self._number, self._block = -1, np.empty(0, "<u4")

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from number ``first`` on, as unsigned 32-bit integers."""
        if not 0 <= first <= first + count <= self.count:
            raise ValueError(f"ids {first} to {first + count} of {self.count}")
        parts = []
        while count:
            number, skip = divmod(first, BLOCK_IDS)
            if number != self._number:
                begin, end = self._offsets[number:number + 2]
                self._number, self._block = number, unpack(self.source.read_at(end - begin, begin), self.bits)
            parts.append(self._block[skip:skip + count][:BLOCK_IDS - skip])
            first, count = first + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def _name(number: int) -> str:
    return f"ids-{number:06d}.bin"


def write_token_files(documents: DataFrame, path: str, tokenizer_dir: str | None = None,
                      end_of_document: int = END_OF_DOCUMENT, vocabulary_ids: int = VOCABULARY_IDS) -> None:
    """Tokenizes ``documents (doc_id, text)`` and writes the ids in ascending order of ``doc_id`` below ``path``.

    Each document's ids end with ``end_of_document``.  Null and empty texts
    are that id alone.  Documents without an id come first; repeated ids keep
    a document of their own each.  No documents: an empty index and no files.
    """
    bits = bits_for(vocabulary_ids)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        batch = next(batches, None)
        if batch is None:
            return
        tokens = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"]).encode
        number = TaskContext.get().partitionId()
        store, folder = _file(path)
        own = f"{folder}/_{_name(number)}.{TaskContext.get().taskAttemptId()}"
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(own, compression=None) as out:
            writer = Writer(out, bits)
            while batch is not None:
                firsts = [writer.count]
                for text in batch.column(1):
                    writer.add(np.array([*tokens(text.as_py()), end_of_document], "<u4"))
                    firsts.append(writer.count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(batch), pa.int32()), batch.column(0), pa.array(firsts[:-1], pa.int64()), pa.array(np.diff(firsts))],
                    names=["file", "doc_id", "first", "n_tokens"])
                batch = next(batches, None)
            writer.finish()
        store.move(own, f"{folder}/{_name(number)}")

    # The sort deals out ranges of ids, so higher partitions hold higher ids.  The row's place splits repeated ids.
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows.orderBy(F.asc_nulls_first("doc_id"), F.monotonically_increasing_id()).mapInArrow(write, INDEX).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: every document in the files below ``path``.

    ``start`` counts the ids of all documents before it.  ``ids`` are the
    document's ids as unsigned 32-bit little-endian integers.
    """
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    # One row per file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, reader, source = None, None, None
        names = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            ids, size, done = [], 0, 0
            for i, (file, first, count) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")))):
                if file != number:
                    if source is not None:
                        source.close()
                    store, folder = _file(path)
                    source = store.open_input_file(f"{folder}/{_name(file)}")
                    number, reader = file, Reader(source)
                ids.append(reader.ids(first, count).tobytes())
                size += len(ids[-1])
                if size >= BATCH_BYTES or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(done, len(ids)) for c in names[:3]), pa.array(ids, pa.binary())], names=names)
                    ids, size, done = [], 0, i + 1
        if source is not None:
            source.close()

    return index.join(files, "file").select("file", "doc_id", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
