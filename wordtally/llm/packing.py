"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only the histogram of piece lengths (at most ``capacity`` numbers) decides
how sequences are composed.  A configuration is a multiset of lengths that
fits one sequence; how often to use each one is a covering linear program
over all configurations.  It is solved by multiplicative weights: every
length has a price, a knapsack dynamic program finds the configurations worth
most at these prices, and lengths that get covered become cheaper.  The
fractional solution is rounded down and its rest solved again; where that
places little, full sequences are rounded up.  The last few pieces are placed
by best fit.

The pieces themselves never meet in one place: the task that tokenizes a
document numbers its pieces among those of the same length, the counts of
each task give every piece a global number for its length, and the plan maps
that number to a sequence and an offset.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.staging import staged

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The vocabulary's one added token: its string in a text is this id.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

# Runs of white space that the split pattern would need too much memory for.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class Encoder:
    """The byte-level BPE vocabulary in ``tokenizer_dir``."""

    def __init__(self, tokenizer_dir: str):
        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._split, self._unsplit = (
            tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLIT_PATTERN, "(?s:.+)"))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text of any length."""
        first, *others = text.split(END_OF_TEXT)
        ids = self._plain(first)
        for part in others:
            ids.append(END_OF_TEXT_ID)
            ids += self._plain(part)
        return ids

    def _plain(self, text: str) -> list[int]:
        """The ids of a text without added tokens.

        The split pattern makes one piece of a run of white space, without its
        last character if more text follows.  Long runs are cut out here by the same rule.
        """
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._split(text[done:run.start()]) + self._unsplit(text[run.start():end])
            done = end
        return ids + self._split(text[done:])


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_dir: str) -> Encoder:
    return Encoder(tokenizer_dir)


def token_pieces(documents: DataFrame, capacity: int = SEQUENCE_TOKENS,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of every document's token ids.

    A document's ids end with an end-of-document id.  Documents of more than
    ``capacity`` ids are cut into pieces of exactly that length, but for the
    first, which may be shorter.  ``part`` and ``nth`` number the pieces of
    one length within the task that made them.  Null text counts as empty: one piece of one id.
    Repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"]).encode
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py()), END_OF_DOCUMENT], "<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    own = ids[start:start + capacity] if piece else ids[:first]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)]))
                    seen[len(own)] += 1
            if rows:
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth")
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(cut, PIECES)


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest total price that fits each room up to ``capacity``, and the item last added for it."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = fits[room]
        best[room], last[room] = best[room - 1], -1
        if n:
            worth = best[room - lengths[:n]] + prices[:n]
            k = n - 1 - int(worth[::-1].argmax())  # the longest of equals: short pieces fill rooms later
            if worth[k] > best[room]:
                best[room], last[room] = worth[k], k
    return best, last


def _configuration(last: np.ndarray, lengths: np.ndarray, first: int, capacity: int) -> Counter[int]:
    """The best configuration that holds item ``first``."""
    items, room = Counter({first: 1}), capacity - int(lengths[first])
    while room > 0:
        if last[room] < 0:
            room -= 1
            continue
        items[int(last[room])] += 1
        room -= int(lengths[last[room]])
    return items


def fractional_cover(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 120,
                     rate: float = 0.5, share: float = 0.1) -> dict[tuple[tuple[int, int], ...], float]:
    """Configurations and how often to use each so that every length is covered: near the linear program's optimum.

    Each round prices the lengths by how far they are covered and advances the
    tenth of them that is furthest behind by ``share`` of its count.
    """
    covered = np.zeros(len(lengths))
    used: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(rounds):
        behind = covered - covered.min()
        _, last = _knapsack(lengths, lengths / capacity * np.exp(-rate * behind), capacity)
        for k in np.lexsort((-lengths, covered))[:len(lengths) // 10 + 1].tolist():
            items = _configuration(last, lengths, k, capacity)
            step = share * min(counts[i] / a for i, a in items.items())
            for i, a in items.items():
                covered[i] += a * step / counts[i]
            key = tuple(sorted(items.items()))
            used[key] = used.get(key, 0.0) + step
    return {key: times / covered.min() for key, times in used.items()}


def _best_fit(items: list[int], capacity: int) -> list[Counter[int]]:
    """Sequences for a few pieces, longest first, each into the fullest sequence that has room."""
    by_room: dict[int, list[Counter[int]]] = {}
    for length in sorted(items, reverse=True):
        room = min((r for r, open_ in by_room.items() if r >= length and open_), default=None)
        sequence = by_room[room].pop() if room is not None else Counter()
        sequence[length] += 1
        by_room.setdefault((capacity if room is None else room) - length, []).append(sequence)
    return [s for group in by_room.values() for s in group]


def _rest(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """A plan for a few pieces by best fit."""
    found = Counter(tuple(sorted(s.items())) for s in _best_fit([n for n, c in left.items() for _ in range(c)], capacity))
    return [(dict(items), times) for items, times in found.items()]


def sequence_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[dict[int, int], int]]:
    """``(configuration, times)`` that use up a histogram of piece lengths exactly, in few sequences.

    The linear program is solved at every size.  Once few pieces are left, best fit
    for all of them is tried as well, and the plan with the fewest sequences is taken.
    """
    left = {n: c for n, c in histogram.items() if c}
    plan = [({capacity: 1}, left.pop(capacity))] if capacity in left else []
    ends = []
    while left:
        if sum(left.values()) <= 4 * len(left):
            ends.append(plan + _rest(left, capacity))
        lengths = np.array(sorted(left))
        cover = fractional_cover(lengths, np.array([left[n] for n in lengths.tolist()], float), capacity)
        before = sum(left.values())
        fill = lambda key: sum(int(lengths[i]) * a for i, a in key)
        for up in (False, True):
            for key, times in sorted(cover.items(), key=lambda x: (-fill(x[0]), -x[1], x[0])):
                items = {int(lengths[i]): a for i, a in key}
                whole = min(1 if up else int(times), *(left.get(n, 0) // a for n, a in items.items()))
                if whole > 0 and (not up or fill(key) == capacity):
                    plan.append((items, whole))
                    for n, a in items.items():
                        left[n] -= a * whole
            if sum(left.values()) <= 0.9 * before:
                break  # solved again for the rest; only where rounding down places little are fractions rounded up
        left = {n: c for n, c in left.items() if c}
        if sum(left.values()) > 0.9 * before:
            break
    # What is left is a few pieces of each configuration, however large the corpus.
    return min([plan + _rest(left, capacity), *ends], key=lambda p: sum(times for _, times in p))


class Placement:
    """Where the n-th piece of each length goes under a plan."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        rows: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: Counter[int] = Counter()
        sequence = 0
        for items, times in plan:
            offset = 0
            for length, each in sorted(items.items(), reverse=True):
                rows.setdefault(length, []).append((taken[length], sequence, each, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
        self.runs = {length: np.array(own, np.int64).T for length, own in rows.items()}
        self.sequences = sequence

    def find(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        sequence, offset = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            first, start, each, base = self.runs[length]
            run = np.searchsorted(first, nth[at], side="right") - 1
            within = nth[at] - first[run]
            sequence[at] = start[run] + within // each[run]
            offset[at] = base[run] + within % each[run] * length
        return sequence, offset


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (see :func:`token_pieces`) with ``sequence_id`` and the gapless ``offset`` in that sequence.

    The plan comes from the counts of all pieces.  No pieces: no rows.
    """
    pieces = staged(pieces, "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    plan = sequence_plan({r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                         capacity)
    placement = Placement(plan)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = placement.find(batch.column("length").to_numpy(), batch.column("nth").to_numpy())
            columns = [batch.column(i) for i in range(5)] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
