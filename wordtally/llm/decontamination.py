"""Finds and removes benchmark passages in training text with an FM-index per training shard.

A shard is one batch of documents.  Only words that occur in the benchmark
can be part of a match, so the shard's text is indexed as its runs of such
words.  Test phrases (windows of consecutive benchmark words) are matched by
backward search over a wavelet matrix, all phrases at once; their positions
come from a sampled suffix array; overlapping occurrences merge into spans.

Documents never move: each task indexes what it reads, and the result of a
document depends on that document and the benchmark alone.  The benchmark is
sent to the tasks in blocks of bounded size, one pass for each block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.staging import staged

WINDOW_WORDS = 10
# Bytes of benchmark text that go to the tasks at once; their windows take about 90 times as much memory.
BLOCK_BYTES = 4 << 20
# Every so many symbols a suffix position is kept.
SAMPLE_EVERY = 8
# Characters of documents that one index covers at most, but for a longer single document.
SHARD_CHARS = 8 << 20

# Words are runs of ASCII letters and digits and of everything beyond ASCII; matching ignores ASCII case.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPACED = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPACED).split()


class Phrases:
    """Test phrases as rows of word numbers, with the items each one stands for."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = defaultdict(set)
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for i in range(max(1, len(ids) - width + 1) if ids else 0):
                owners[tuple(ids[i:i + width])] |= {number[name]} if name is not None else set()
        keys = list(owners)
        self.lengths = np.array([len(k) for k in keys], np.int64)
        self.shortest = int(self.lengths.min()) if keys else 0
        self.words = np.zeros((len(keys), width), np.int64)
        for i, key in enumerate(keys):
            self.words[i, :len(key)] = key
        self.owners = [sorted(owners[k]) for k in keys]


class Index:
    """FM-index of a sequence of symbols in which 0 ends a run; no match crosses the end of a run."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        ends = np.flatnonzero(symbols == 0)
        # Suffixes sort by prefix doubling; ends of runs differ from each other, so ranks soon do too.
        rank = symbols + len(ends)
        rank[ends] = np.arange(len(ends))
        step = 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[:n - step] = rank[step:] + 1
            key = rank * (n + int(symbols.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            step *= 2
        last = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        rows = last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (rows >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), n - int(ones.sum())))
            rows = np.concatenate((rows[ones == 0], rows[ones == 1]))
        self.last = last
        # Positions are kept at run starts, where the walk to the left must end, and at regular steps.
        kept = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.kept, self.nth_kept, self.positions = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``row`` rows of the transform."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            row = np.where(high, zeros + ones[row], row - ones[row])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase."""
        lo, hi = np.zeros(len(phrases.words), np.int64), np.full(len(phrases.words), len(self.last))
        for at in reversed(range(phrases.words.shape[1])):
            on = np.flatnonzero((phrases.lengths > at) & (lo < hi))
            symbol = phrases.words[on, at]
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            lo[on] = np.where(known, self.before[symbol] + self.rank(symbol, lo[on]), 0)
            hi[on] = np.where(known, self.before[symbol] + self.rank(symbol, hi[on]), 0)
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by steps to the left until one is kept."""
        found = np.zeros(len(rows), np.int64)
        walk, steps = np.arange(len(rows)), 0
        while len(walk):
            here = self.kept[rows]
            found[walk[here]] = self.positions[self.nth_kept[rows[here]]] + steps
            walk, rows, steps = walk[~here], rows[~here], steps + 1
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
        return found


def find(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its number of words, the merged spans of words in occurrences, and the items that occur."""
    symbols, first_word, owner, sizes = [], [], [], []
    for doc, text in enumerate(texts):
        own = words(text)
        sizes.append(len(own))
        ids = np.fromiter((phrases.vocabulary.get(w, 0) for w in own), np.int64, len(own))
        ids = np.concatenate(([0], ids, [0]))
        cuts = np.flatnonzero(ids == 0)
        for k in np.flatnonzero(np.diff(cuts) > phrases.shortest).tolist():
            symbols.append(ids[cuts[k] + 1:cuts[k + 1] + 1])
            first_word.append(int(cuts[k]))
            owner.append(doc)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[int]] = [set() for _ in texts]
    if symbols and len(phrases.words):
        starts = np.concatenate(([0], np.cumsum([len(s) for s in symbols])))
        index = Index(np.concatenate(symbols))
        lo, hi = index.search(phrases)
        count = np.maximum(hi - lo, 0)
        phrase = np.repeat(np.arange(len(lo)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + lo[phrase]
        at = index.locate(rows)
        edge = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + phrases.lengths[phrase], -1)
        hit = np.concatenate(([0], (np.cumsum(edge) > 0).astype(np.int8)))
        change = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        for begin, end in change.tolist():
            run = int(np.searchsorted(starts, begin, side="right")) - 1
            base = first_word[run] - int(starts[run])
            spans[owner[run]].append((base + begin, base + end))
        docs = np.array(owner)[np.searchsorted(starts, at, side="right") - 1]
        for doc, p in np.unique(np.stack([docs, phrase]), axis=1).T.tolist():
            items[doc].update(phrases.owners[p])
    return [(n, s, [phrases.names[i] for i in sorted(own)]) for n, s, own in zip(sizes, spans, items)]


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words; a line break stands in their place."""
    data = text.encode()
    at = [m.span() for m in _WORD.finditer(data)]
    parts, done = [], 0
    for begin, end in spans:
        parts.append(data[done:at[begin][0]])
        done = at[end - 1][1]
    return b"\n".join([*parts, data[done:]]).decode()


def _merged(a: list, b: list) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for begin, end in sorted([*map(tuple, a), *map(tuple, b)]):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [tuple(x) for x in out]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[bool, list[tuple[str | None, str | None]]]]:
    """The items in blocks, read one at a time, each with whether it is the last."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // block_bytes + 1
    for i in range(n):
        yield i == n - 1, [tuple(r) for r in rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == i).collect()]


def with_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, cut: bool = False,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(row, text, n_words, spans, items)``: the benchmark passages in each row of ``documents``.

    ``row`` holds the document's other columns; ``spans`` are merged ranges of
    word numbers ``(begin, end)`` inside occurrences of any ``width``
    consecutive words of a benchmark item, or of a whole shorter item; ``items``
    are the ids of the items with occurrences, as sorted strings.  With
    ``cut`` the spans are removed from ``text``; without it ``text`` is null.
    Null text has no words.  An empty benchmark finds nothing.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    row = F.struct(*others) if others else F.struct(F.lit(1).alias("none"))
    frame = documents.select(row.alias("row"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.expr("cast(array() as array<struct<begin: long, end: long>>)").alias("spans"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    schema = frame.schema
    for final, block in _blocks(benchmark, block_bytes):
        phrases = Phrases(block, width)

        def scan(batches: Iterator[pa.RecordBatch], phrases=phrases, final=final) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                sizes = np.cumsum(pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy(
                    zero_copy_only=False)) // SHARD_CHARS
                cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(whole)] if len(whole) else []
                for begin, end in zip(cuts, cuts[1:]):
                    batch = whole.slice(begin, end - begin)
                    texts = batch.column(1).to_pylist()
                    found = find(texts, phrases)
                    known = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())
                    rows = [(n, _merged([s.values() for s in old], spans), sorted({*had, *items}))
                            for (n, spans, items), (old, had) in zip(found, known)]
                    if final:
                        texts = [without_spans(t, s) if s else t for t, (_, s, _) in zip(texts, rows)] if cut else [
                            None] * len(rows)
                    spans = [[{"begin": b, "end": e} for b, e in s] for _, s, _ in rows]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(texts, batch.schema.field(1).type), pa.array([r[0] for r in rows], pa.int64()),
                         pa.array(spans, batch.schema.field(3).type), pa.array([r[2] for r in rows], batch.schema.field(4).type)],
                        names=["row", "text", "n_words", "spans", "items"])

        frame = frame.mapInArrow(scan, schema)
        if not final:
            frame = staged(frame, "benchmark-passages")
    return frame


def decontaminated(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with benchmark passages cut out of ``text``; other columns and clean texts are unchanged."""
    found = with_passages(documents, benchmark, width, cut=True)
    return found.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
