"""SimHash fingerprints and their near-duplicate groups.

Fingerprints that differ in few bits are found by a self-join of binary
tries.  With an error budget of k bits, two linked fingerprints agree on at
least one of k + 1 bit blocks, so each block in turn is rotated to the front
and the fingerprints are shuffled by it; a task then holds whole subtries
below that block.  It walks pairs of trie nodes together from there, adds up
the bits in which they differ, and drops a pair of nodes as soon as the
budget is exceeded.

Equal fingerprints are one leaf, whatever the number of their documents, and
a leaf has at most a fixed number of neighbours within the budget, so the
links grow with the distinct fingerprints and never with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.staging import document_key, staged
from wordtally.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
# Pairs of trie nodes that one step of the walk holds at most.
FRONTIER = 1 << 18

_BYTE_COUNTERS = np.uint64(0x0101010101010101)


def _hashes(text: str, width: int) -> list[int]:
    """XXH64 of each run of ``width`` words, of the whole sequence if it is shorter."""
    words = text.encode().lower().split()  # on bytes, both treat ASCII only
    if not words:
        return []
    line = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(line, HASH_SEED)]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(line[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[width - 1:].tolist())]


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the shingles' hashes; zero without words."""
    hashes = np.array(_hashes(text or "", width), np.uint64)
    if not len(hashes):
        return 0
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for shift in range(8):
        # Eight one-byte counters at a time; 255 hashes cannot overflow them.
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTE_COUNTERS, blocks)
        counts[:, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * counts.ravel() > len(hashes)), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every document; null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["key", "fingerprint"])

    rows = documents.select(document_key().alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(compute, "key struct<doc_id: long, a: long, b: long>, fingerprint long")


def _rotated(values: np.ndarray, left: int) -> np.ndarray:
    left %= BITS
    return values if left == 0 else (values << np.uint64(left)) | (values >> np.uint64(BITS - left))


def trie_pairs(keys: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``keys`` with equal first ``depth`` bits and at most ``budget`` differing bits.

    A trie node is the range of keys that share a prefix.
    """
    if len(keys) < 2:
        return
    top = keys >> np.uint64(BITS - depth)
    lo = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    hi = np.append(lo[1:], len(keys))
    many = hi - lo > 1
    nodes = np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, many]
    stack = [(depth, nodes[:, i:i + FRONTIER]) for i in range(0, nodes.shape[1], FRONTIER)]
    while stack:
        depth, nodes = stack.pop()
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a, b = nodes[0, single], nodes[2, single]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        if near.any():
            yield a[near], b[near]
        a_lo, a_hi, b_lo, b_hi, errors = nodes[:, ~single]
        if depth == BITS or not len(a_lo):
            continue
        shift = np.uint64(BITS - 1 - depth)
        split = lambda lo, hi: np.clip(np.searchsorted(keys, ((keys[lo] >> shift) | np.uint64(1)) << shift), lo, hi)
        a_mid, b_mid = split(a_lo, a_hi), split(b_lo, b_hi)
        same = a_lo == b_lo
        children = np.concatenate([
            np.stack([a_lo, a_mid, b_lo, b_mid, errors]), np.stack([a_mid, a_hi, b_mid, b_hi, errors]),
            np.stack([a_lo, a_mid, b_mid, b_hi, errors + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, errors + 1])[:, ~same]], axis=1)
        alone = (children[0] == children[2]) & (children[1] - children[0] == 1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget) & ~alone
        children = children[:, alive]
        stack += [(depth + 1, children[:, i:i + FRONTIER]) for i in range(0, children.shape[1], FRONTIER)]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: the distinct values of ``prints.fingerprint`` that differ in 1 to ``max_bits`` bits."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    value = F.col("fingerprint")

    def block(i: int) -> Column:
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned(F.shiftleft(value, edges[i]), BITS - width)

    keyed = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("band"), block(i).alias("block"))
                                           for i in range(max_bits + 1)])).alias("at"))
    keyed = keyed.select("at.band", "at.block", "fingerprint").repartition("band", "block").sortWithinPartitions(
        "band", "block")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the last block, which may go on in the next batch

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for band in np.unique(rows[0]).tolist():
                keys = np.sort(_rotated(rows[2, rows[0] == band].view(np.uint64), edges[band]))
                for a, b in trie_pairs(keys, edges[band + 1] - edges[band], max_bits):
                    back = [_rotated(keys[i], BITS - edges[band]).view(np.int64) for i in (a, b)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in back], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            new = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
            cut = int(new[-1]) + 1 if len(new) else 0
            goes_on = held and (held[-1][:2, -1] == rows[:2, -1]).all()
            if cut or not goes_on:
                yield from found(np.concatenate([*held, rows[:, :cut]], axis=1)) if held or cut else ()
                held = []
            held.append(rows[:, cut:])
        if held:
            yield from found(np.concatenate(held, axis=1))

    return keyed.mapInArrow(join, "a long, b long")


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component, component_id)`` for every row of ``documents (doc_id, text)``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component`` is the smallest (signed) fingerprint of the
    group and ``component_id`` the smallest ``doc_id`` that links lead to (null
    only if no document of the group has an id).  Texts without
    words have fingerprint zero and are linked like any other.
    """
    prints = staged(with_fingerprints(documents, width), "fingerprints")
    groups = connected_components(close_pairs(prints, max_bits)).select(
        F.col("node").alias("fingerprint"), "component")
    own = prints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first")).join(groups, "fingerprint", "left")
    own = staged(own.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")),
                 "fingerprint-groups")
    smallest = own.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(own.join(smallest, "component").select("fingerprint", "component", "component_id"),
                       "fingerprint").select("key", "fingerprint", "component", "component_id")


def one_per_group(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without near duplicates: the row with the smallest id of each group stays, columns unchanged."""
    groups = near_duplicate_groups(documents, width, max_bits)
    # Rows without an id come last; of rows with one id, the smaller text key stays.
    order = F.struct(F.col("key.doc_id").isNull().alias("none"), "key.doc_id", "key.a", "key.b")
    stay = groups.groupBy("component").agg(
        F.min(F.struct(order.alias("order"), "key")).alias("least")).select(F.col("least.key").alias("key"))
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(stay, "key").dropDuplicates(["key"]).select("row.*")
