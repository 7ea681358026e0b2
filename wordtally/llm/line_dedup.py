"""Removes runs of lines that repeat an earlier passage of the corpus.

A passage is a run of consecutive lines with at least ``min_words`` words.
The line hashes of every shortest such run are a window, and the smallest
hash in it is selected (winnowing): two equal passages contain equal windows,
so they are guaranteed to share a selected line, their fingerprint.

Positions join on these fingerprints.  From every fingerprint that occurs
more than once the match is extended to both sides, to each shortest passage
around it, and the extended passages are compared whole: all but the first
occurrence are repeats.  Repeats that touch or overlap merge, so a repeated
run goes as far as it matches.  Each occurrence meets only the first one,
never all others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.staging import document_key, staged

MIN_WORDS = 50
KEY = "key struct<doc_id: long, a: long, b: long>"


def passages(lines: list[bytes], min_words: int) -> set[tuple[int, int]]:
    """Every shortest run of lines ``(begin, end)`` with ``min_words`` words, from each first and to each last line."""
    counts = [len(line.split()) for line in lines]
    if sum(counts) < min_words:
        return set()
    total = np.fromiter(accumulate(counts, initial=0), np.int64, len(counts) + 1)
    filled = np.flatnonzero(counts)
    begins = filled[total[filled] + min_words <= total[-1]]
    ends = filled[total[filled + 1] >= min_words] + 1
    return {*zip(begins.tolist(), np.searchsorted(total, total[begins] + min_words).tolist()),
            *zip((np.searchsorted(total, total[ends] - min_words, side="right") - 1).tolist(), ends.tolist())}


def fingerprints(text: bytes, min_words: int) -> dict[int, bytes]:
    """The selected line hashes of a text, each with the packed passages whose smallest hash it is."""
    lines = text.split(b"\n")
    runs = passages(lines, min_words)
    if not runs:
        return {}
    hashes = [xxhash.xxh3_64_intdigest(line) if line.strip() else 1 << 64 for line in lines]
    at = list(accumulate((len(line) + 1 for line in lines), initial=0))
    selected = defaultdict(list)
    for begin, end in sorted(runs):
        least = hashes[begin] if end - begin == 1 else min(hashes[begin:end])
        selected[least].append(xxhash.xxh3_128_digest(text[at[begin]:at[end] - 1])
                               + begin.to_bytes(4, "little") + end.to_bytes(4, "little"))
    return {least: b"".join(own) for least, own in selected.items()}


def _positions(documents: DataFrame, min_words: int) -> DataFrame:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, prints, runs = [], [], []
            for i, text in enumerate(batch.column(1)):
                for least, own in fingerprints(text.as_py(), min_words).items():
                    rows.append(i)
                    prints.append(least)
                    runs.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(runs, pa.binary())],
                names=["key", "fingerprint", "runs"])

    rows = documents.where(F.length("text") > 0).select(document_key().alias("key"), F.col("text").cast("binary"))
    return rows.mapInArrow(select, f"{KEY}, fingerprint long, runs binary")


def _extended(positions: DataFrame) -> DataFrame:
    """``(passage, key, begin, end)``: the passages around each fingerprint."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("passage", "V16"), ("begin", "<i4"), ("end", "<i4")])
        for batch in batches:
            blobs = batch.column(1).to_pylist()
            runs = np.frombuffer(b"".join(blobs), kind)
            row = np.repeat(np.arange(len(blobs)), [len(b) // kind.itemsize for b in blobs])
            passage = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(16), len(runs), [None, pa.py_buffer(np.ascontiguousarray(runs["passage"]).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [passage.cast(pa.binary()), batch.column(0).take(pa.array(row)), pa.array(runs["begin"].astype(np.int32)),
                 pa.array(runs["end"].astype(np.int32))], names=["passage", "key", "begin", "end"])

    return positions.select("key", "runs").mapInArrow(unpack, f"passage binary, {KEY}, begin int, end int")


def _kept_lines(repeats: DataFrame) -> DataFrame:
    """``(key, kept)``: the ranges of lines ``(first, size)`` outside a document's repeats, ``first`` from 1."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for runs in batch.column(1).to_pylist():
                own, free = [], 0
                for begin, end in sorted((r["begin"], r["end"]) for r in runs):
                    if begin > free:
                        own.append({"first": free + 1, "size": begin - free})
                    free = max(free, end)
                kept.append([*own, {"first": free + 1, "size": 1 << 30}])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32())])))],
                names=["key", "kept"])

    return repeats.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("runs")).mapInArrow(
        merge, f"{KEY}, kept array<struct<first: int, size: int>>")


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later repeats of passages deleted from ``text``, and ``lines_removed`` (long) added last.

    The occurrence with the smallest ``(doc_id, text hash, line)`` stays; within one
    document, a repeat counts only if it does not overlap the first.  Other
    lines keep their order.  Documents without a repeat, empty and null texts
    are unchanged.  Rows that hold the same id and text are one document and
    end up equal.  Lines are compared byte by byte and split at
    line feeds; blank lines between two repeats may stay.
    """
    found = staged(_positions(documents, min_words), "line-fingerprints")
    shared = found.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("runs")).alias("size"))
    # A fingerprint of one document can still hold one passage several times.
    # As a table of its own, so that Spark can split the positions of a very frequent fingerprint.
    shared = staged(shared.where((F.col("n") > 1) | (F.col("size") > 24)).select("fingerprint"), "repeated-fingerprints")
    around = staged(_extended(found.join(shared, "fingerprint")), "repeated-passages")
    first = staged(around.groupBy("passage").agg(
        F.min(F.struct("key", "begin", "end")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-passages")
    later = around.join(first, "passage").where(
        (F.col("key") != F.col("first.key")) | (F.col("begin") >= F.col("first.end")))
    kept = _kept_lines(later.select("key", "begin", "end"))

    name = next(n for n in ("lines_removed", *(f"lines_removed_{i}" for i in range(2, 99))) if n not in documents.columns)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row")
    rows = documents.select(document_key().alias("key"), F.col("text"), others).join(kept, "key", "left")
    lines = F.split("text", "\n")
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(
        F.transform("kept", lambda r: F.slice("lines", r["first"], r["size"]))), "\n"))
    rows = rows.withColumn("lines", F.when(F.col("kept").isNotNull(), lines))
    left = F.aggregate("kept", F.lit(0), lambda n, r: n + F.greatest(F.lit(0), F.least(
        r["size"], F.size("lines") - r["first"] + 1)))
    return rows.select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns],
                       F.coalesce((F.size("lines") - left).cast("long"), F.lit(0).cast("long")).alias(name))
