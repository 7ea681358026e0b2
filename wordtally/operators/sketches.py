"""Bounded-memory estimates over token tables.

Each estimate is one aggregation whose per-partition state has a fixed size
(HyperLogLog++ registers, a frequent-items sketch, a quantile summary), merged
across partitions, so memory does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_SCALE = 10_000  # sampling resolution: keep-probabilities are multiples of 1/10,000


# The most counters a frequent-items sketch can have, as a power of two.
MAX_TRACKED = 1 << 19


def distinct_estimate(token_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: HyperLogLog++ estimate of the distinct words.

    Repeated words and repeated rows leave the registers unchanged.
    """
    return token_rows.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def heavy_hitters(token_rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Words whose share of all tokens is at least ``min_share``, with estimated counts.

    One pass: the token total and a frequent-items sketch are aggregated
    together.  Both the sketch's counters and the words it returns follow from
    ``min_share``; a share too small for the largest sketch is an error.  The
    sketch's error is far below ``min_share / 4`` of the total, so words are kept when their estimate
    reaches three quarters of the threshold: every word at or above the
    threshold is kept and none below half of it.
    """
    # Fewer than 2 / min_share words can reach half the threshold.
    candidates, tracked = math.ceil(2 / min_share), 1 << math.ceil(math.log2(32 / min_share))
    if tracked > MAX_TRACKED:
        raise ValueError(f"min_share must be at least {32 / MAX_TRACKED:.2g}")
    agg = token_rows.agg(
        F.count(F.lit(1)).alias("t"),
        F.expr(f"approx_top_k(word, {int(candidates)}, {int(tracked)})").alias("top"),
    )
    return (agg.select("t", F.explode("top").alias("e"))
            .where(F.col("e.count") >= F.col("t") * F.lit(0.75 * min_share))
            .select(F.col("e.item").alias("word"), F.col("e.count").cast("long").alias("est_cnt")))


def keep_sample(keys: Sequence[str], probability: float, seed: int) -> F.Column:
    """Deterministic Bernoulli choice per key: the same keys and seed always give the same rows.

    Decided from a hash of the key columns, so the sample does not depend on
    partitioning or task order and can be applied before any shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(SAMPLE_SCALE))
    return bucket < F.lit(int(round(probability * SAMPLE_SCALE)))


def scaled_sample_counts(token_rows: DataFrame, probability: float) -> DataFrame:
    """``(word, est_cnt)``: counts over sampled rows scaled up by 1 / probability."""
    scale = int(round(1 / probability))
    return token_rows.groupBy("word").agg((F.count(F.lit(1)) * F.lit(scale)).alias("est_cnt"))


def count_quantiles(counts: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                    accuracy: int = 100_000) -> DataFrame:
    """``(q, value)``: approximate quantiles of per-word counts (rank error about 1 / accuracy)."""
    arr = F.percentile_approx("cnt", [float(q) for q in qs], accuracy)
    return counts.agg(arr.alias("v")).select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("value").cast("long").alias("value"))
