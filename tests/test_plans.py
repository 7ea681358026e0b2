"""Physical-plan checks: pruning, partial aggregation, no Python in hot paths, bounded top-k."""

from __future__ import annotations

import re

from wordtally.plans import corpus, documents, feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_one_column_and_aggregates_map_side(spark, sf001):
    plan = plan_of(documents.strip_word_counts(spark, sf001))
    assert re.search(r"ReadSchema: struct<text:string>", plan)
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(corpus.top_words_per_folder(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_words_is_a_per_partition_top_k(spark, sf001):
    plan = plan_of(corpus.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_counts_and_feed_queries_stay_in_the_jvm(spark, sf001):
    for df in (documents.tokenizer_differences(spark, sf001), corpus.bigram_counts(spark, sf001),
               corpus.line_cooccurrence_pairs(spark, sf001), feed.sliding_window_top_words(spark, sf001)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_tokenizer_differences_scans_the_text_once(spark, sf001):
    plan = plan_of(documents.tokenizer_differences(spark, sf001))
    assert plan.count("FileScan parquet") == 1
