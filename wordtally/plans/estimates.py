"""Quick estimates over the current corpus: distinct words, heavy hitters, samples, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators import counts as C
from wordtally.operators import sketches as K
from wordtally.plans.corpus import corpus_counts, corpus_tables
from wordtally.sources.corpus import current_files, unique_lines

SAMPLE_PROBABILITY = 0.01
SAMPLE_SEED = 42


def _current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines of current files, copies included (no shuffle)."""
    files, lines = corpus_tables(spark, tables_dir)
    return lines.join(current_files(files).select("file_id"), "file_id")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct strip tokens, within a few percent.

    Stored copies of a line only repeat words, which leave the sketch
    unchanged, so the copies need not be removed first.
    """
    return K.distinct_estimate(C.tokens(_current_rows(spark, tables_dir)))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Words with at least ``min_share`` of all tokens, from one pass with bounded memory."""
    files, lines = corpus_tables(spark, tables_dir)
    rows = unique_lines(lines.select("file_id", "byte_offset", "text")).join(
        current_files(files).select("file_id"), "file_id")
    return K.heavy_hitters(C.tokens(rows), min_share)


def sampled_word_count_estimate(spark: SparkSession, tables_dir: str,
                                probability: float = SAMPLE_PROBABILITY, seed: int = SAMPLE_SEED) -> DataFrame:
    """Word counts estimated from a 1% sample of lines, scaled up.

    The keep decision hashes (file_id, byte_offset) with the seed, so it is
    taken at the scan, before copies are removed, and reruns give the same sample.
    """
    files, lines = corpus_tables(spark, tables_dir)
    sampled = lines.where(K.keep_sample(["file_id", "byte_offset"], probability, seed))
    rows = unique_lines(sampled.select("file_id", "byte_offset", "text")).join(
        current_files(files).select("file_id"), "file_id")
    return K.scaled_sample_counts(C.tokens(rows), probability)


def approx_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of per-word counts."""
    return K.count_quantiles(corpus_counts(spark, tables_dir))
