"""Vocabulary size of any span of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's words.  Sketches of several
days merge into that of their span, in which a word used on several days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import strip_words
from wordtally.functions.time import utc_date
from wordtally.plans.feed import feed_messages, first_deliveries
from wordtally.session import scratch_path
from wordtally.sources.slots import SlotTable

# Sketches of up to 8 kB, off by about 1.1 percent on average.
SKETCH_BITS = 13
SPANS = (1, 7, 28, 91)


def add_messages(spark: SparkSession, messages: DataFrame, table_dir: str) -> None:
    """Merges the words of ``messages (event_time, body)`` into the daily summaries below ``table_dir``, as one change.

    Adding the same messages again changes nothing.
    """
    words = messages.select(utc_date("event_time").alias("day"), F.explode(strip_words("body")).alias("word"))
    days = words.groupBy("day").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words"))
    store = SlotTable(spark, table_dir)
    stored = store.part("days")
    if stored is not None:
        days = stored.unionByName(days).groupBy("day").agg(F.hll_union_agg("words").alias("words"))
    store.replace_part("days", days)


def vocabulary_of_spans(spark: SparkSession, table_dir: str, spans: Sequence[int] = SPANS) -> DataFrame:
    """Per stored day, the estimated number of distinct words in the last ``spans`` days up to it: ``words_<n>d``.

    Reads the summaries alone.  Its cost depends on the number of days, not on the number of messages.
    """
    days = SlotTable(spark, table_dir).part("days")
    ends = F.explode(F.sequence("day", F.date_add("day", max(spans) - 1)))
    spread = days.select(ends.alias("end"), "day", "words").join(days.select(F.col("day").alias("end")), "end", "left_semi")
    of_span = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.date_diff("end", "day") < n, F.col("words"))))
    return spread.groupBy("end").agg(*[of_span(n).alias(f"words_{n}d") for n in spans]).withColumnRenamed("end", "day")


def rolling_vocabulary_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Summarise the message feed by day, each message once, and estimate the vocabulary of 1, 7, 28 and 91 days."""
    table_dir = table_dir or scratch_path(spark, "daily-vocabulary")
    add_messages(spark, first_deliveries(feed_messages(spark, tables_dir)), table_dir)
    return vocabulary_of_spans(spark, table_dir)
