"""Laws of counting: merging partial counts equals counting, and the totals agree everywhere."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtally.operators.counts import merge_counts, word_count
from wordtally.operators.stats import bucket_stats, corpus_stats, reduction_stats

WORDS = ["the", "a", "don't", "State-of-the-art", "3.14", "año", "007", "null", "Zebra", "x\ty", ""]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.lists(st.sampled_from(WORDS), max_size=12)), min_size=1, max_size=12),
       st.integers(1, 5), st.sampled_from(["strip", "split"]))
def test_merging_partials_equals_counting(spark, docs, parts, mode):
    rows = [(g, " ".join(ws)) for g, ws in docs]
    df = spark.createDataFrame(rows, "g int, text string").repartition(parts)
    direct = {r.word: r.cnt for r in word_count(df, mode=mode).collect()}
    merged = {r.word: r.cnt for r in merge_counts(word_count(df, mode=mode, by=["g"])).collect()}
    assert merged == direct
    total = sum(direct.values())
    assert sum(r.records for r in bucket_stats(word_count(df, mode=mode)).collect()) == total
    stats = corpus_stats(df.withColumn("source", F.col("g").cast("string")), mode=mode).first()
    assert (stats.total_words, stats.unique_words) == (total, len(direct))
    red = reduction_stats(word_count(df, mode=mode, by=["g"])).first()
    assert red.input_records == total
    assert red.reduction_pct is None if total == 0 else red.reduction_pct <= 100


def test_empty_input_gives_zero_rows_of_totals(spark):
    df = spark.createDataFrame([], "source string, text string")
    s = corpus_stats(df).first()
    assert (s.input_files, s.total_lines, s.total_words, s.unique_words) == (0, 0, 0, 0)
    assert [tuple(r) for r in bucket_stats(word_count(df)).orderBy("bucket").collect()] == [(k, 0, 0) for k in range(4)]
    r = reduction_stats(word_count(df, by=["source"])).first()
    assert (r.input_records, r.output_records, r.reduced_records, r.reduction_pct) == (0, 0, 0, None)
