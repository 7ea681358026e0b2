"""Ranks documents for search queries term at a time, with a limit on new candidates.

Each task scores the documents it reads, one query after the other.  The terms
of a query are taken from the rarest to the most frequent one.  A document
gets an accumulator when a term first adds to its score.  Once the terms that
remain cannot lift a new document to the lowest score of the best ``k`` so
far, no accumulators are added; those that exist are still updated exactly.
The best ``k`` of every task are merged in two steps.

The queries go to the tasks in blocks of bounded size, one pass for each
block.  Scores need the whole corpus's counts, so a pass first stores how often
each document holds the block's terms.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.staging import staged

BEST = 50
# Bytes of query text that go to the tasks at once.
BLOCK_BYTES = 4 << 20
# Bytes of a text whose terms are listed at once.
SLICE_BYTES = 1 << 20
# In how many parts the tasks' results for one query are merged first.
MERGE_PARTS = 64

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; A to Z count as lower case.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text of any length, some at a time."""
    text, at = text.translate(_SPACED), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


COUNTED = "doc_id long, n_terms long, terms array<int>, times array<int>"


def _counted(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Documents with a term: how many terms they hold, and how often those in ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, ends, own, times = [], [], [0], [], []
            for i, text in enumerate(batch.column(1)):
                found: Counter[bytes] = Counter()
                n = 0
                for some in terms(text.as_buffer().to_pybytes()) if text.is_valid else ():
                    n += len(some)
                    found.update(some)
                if n:
                    held = [(numbers[t], c) for t, c in found.items() if t in numbers]
                    own += [t for t, _ in held]
                    times += [c for _, c in held]
                    kept.append(i)
                    lengths.append(n)
                    ends.append(len(own))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (own, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "n_terms", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTED)


class _Best:
    """The ``k`` highest scores of a query so far; equal scores by ascending document id, documents without one last."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.missing = k, np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    @property
    def lowest(self) -> int:
        """What a document must reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        scores, ids, missing = (np.concatenate(x) for x in ((self.scores, scores), (self.ids, ids), (self.missing, missing)))
        order = np.lexsort((ids, missing, -scores))[:self.k]
        self.scores, self.ids, self.missing = scores[order], ids[order], missing[order]


def score_query(postings: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int, lowest: int) -> np.ndarray:
    """Scores of the documents of a shard; exact for all that reach ``lowest`` and the ``k`` best of the shard.

    ``postings`` holds, from the rarest term on, the documents with the term and what it adds to their scores.
    """
    scores = np.zeros(n_documents, np.int64)
    rest = [0]
    for _, gains in reversed(postings):
        rest.append(rest[-1] + int(gains.max()))
    rest.reverse()
    growing = True
    for i, (documents, gains) in enumerate(postings):
        if growing:
            scores[documents] += gains
            left = rest[i + 1]
            # The kth partial score is only looked up where some score is above what is left.
            growing = left >= lowest and (n_documents < k or left >= scores.max() or left >= np.partition(scores, -k)[-k])
        else:
            known = scores[documents] > 0
            scores[documents[known]] += gains[known]
    return scores


def _ranked_block(documents: DataFrame, queries: dict[object, set[bytes]], kind: T.DataType, k: int) -> DataFrame:
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    counted = staged(_counted(documents, numbers), "term-counts")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([_weight(n_documents, holding.get(i, 0)) for i in range(len(numbers))], np.int64)
    rarest_first = [sorted((numbers[t] for t in own if numbers[t] in holding), key=lambda t: (holding[t], t)) for own in queries.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in rarest_first]
        for batch in batches:
            ids, missing = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            length = np.array([50 + 50 * n * n_documents // n_terms for n in batch.column(1).to_pylist()], np.int64)
            own, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            document = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            gains = weights[own] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))
            order = np.argsort(own, kind="stable")
            document, gains = document[order], gains[order]
            ends = np.searchsorted(own[order], np.arange(len(weights) + 1))
            for query, found in zip(rarest_first, best):
                postings = [(document[ends[t]:ends[t + 1]], gains[ends[t]:ends[t + 1]]) for t in query if ends[t] < ends[t + 1]]
                if not postings:
                    continue
                scores = score_query(postings, len(batch), k, found.lowest)
                least = max(found.lowest, int(np.partition(scores, -k)[-k]) if len(scores) > k else 1)
                top = np.flatnonzero(scores >= least)
                found.add(scores[top], ids[top], missing[top])
        rows = [(pa.array(np.full(len(b.ids), i), pa.int64()), pa.array(b.ids, mask=b.missing), pa.array(b.scores)) for i, b in enumerate(best)]
        for i in range(0, len(rows), 1000):
            columns = [pa.concat_arrays(c) for c in zip(*rows[i:i + 1000])]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    found = counted.mapInArrow(search, "query long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    for group in (["query", part], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame(
        list(enumerate(queries)), T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind)]))
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of the queries, some queries at a time."""
    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // block_bytes + 1
    for i in range(n):
        block: dict[object, set[bytes]] = defaultdict(set)
        for name, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i).collect():
            for some in terms((text or "").encode()):
                block[name].update(some)
        yield block


def ranked(documents: DataFrame, items: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that fit each query in ``items (item_id, text)`` best.

    A query is the set of terms of its text; rows with equal ``item_id`` are
    one query.  A term weighs more the fewer documents hold it, and counts
    more the more often and the shorter the document.  All scores are
    integers above 0; equal ones rank by ascending ``doc_id``, documents without one
    last.  Repeated documents each have a rank.  Null and empty texts hold no
    terms, so they find nothing and are never found.
    """
    kind = items.schema["item_id"].dataType
    found = [_ranked_block(documents, block, kind, k) for block in _blocks(items, block_bytes) if block]
    nothing = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found) if found else nothing
