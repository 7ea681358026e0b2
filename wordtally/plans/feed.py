"""Batch queries over a stored message feed (``feed_messages``), each message counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import strip_words
from wordtally.functions.time import MICROS_PER_HOUR, utc_date, utc_hour_start
from wordtally.operators.bursts import burst_periods
from wordtally.operators.ranking import top_k_per_group
from wordtally.plans.sql import strip_token_list
from wordtally.session import checkpoint_root
from wordtally.sources.tables import read_table

LATE_AFTER_HOURS = 2
TREND_DAYS = 7
TREND_MIN_COUNT = 20
TREND_TOP = 10
SLIDING_WINDOW_HOURS = 24
SLIDING_TOP = 5


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message: its first delivery (smallest arrived_at) and its delivery count.

    The message's fields come from that first delivery (ties broken by the
    fields themselves, so the choice is deterministic even if copies
    disagree); the aggregation is keyed by msg_id, which spreads evenly.
    """
    first = F.min(F.struct("arrived_at", "topic", "producer", "event_time", "body")).alias("f")
    return feed.groupBy("msg_id").agg(first, F.count(F.lit(1)).alias("deliveries")).select(
        "msg_id", "f.topic", "f.producer", "f.event_time", "f.body", "f.arrived_at", "deliveries")


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC event day: messages, deliveries, late and early messages, largest delay."""
    msgs = first_deliveries(feed_messages(spark, tables_dir))
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    per_msg = msgs.select("topic", utc_date("event_time").alias("day"), "deliveries", delay_us.alias("d"))
    return per_msg.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("deliveries").alias("deliveries"),
        F.count(F.when(F.col("d") > F.lit(LATE_AFTER_HOURS * MICROS_PER_HOUR), True)).alias("late"),
        F.count(F.when(F.col("d") < 0, True)).alias("early"),
        F.floor(F.max("d") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


LATE_DELIVERY_REPORT_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at, topic NULLS FIRST,
                  producer NULLS FIRST, event_time NULLS FIRST, body NULLS FIRST) AS rn,
                  count(*) OVER (PARTITION BY msg_id) AS deliveries FROM feed_messages),
m AS (SELECT msg_id, topic, event_time, arrived_at AS first_at, deliveries FROM f WHERE rn = 1),
d AS (SELECT topic, CAST(timezone('UTC', event_time) AS DATE) AS day, deliveries,
             epoch_us(first_at) - epoch_us(event_time) AS d FROM m)
SELECT topic, day, count(*)::BIGINT AS messages, sum(deliveries)::BIGINT AS deliveries,
       (count(*) FILTER (WHERE d > 7200000000))::BIGINT AS late, (count(*) FILTER (WHERE d < 0))::BIGINT AS early,
       floor(max(d) / 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY 1, 2"""


def daily_word_counts(feed: DataFrame) -> DataFrame:
    """``(day, word, cnt)`` over each message once, by UTC event day."""
    msgs = first_deliveries(feed)
    return (msgs.select(utc_date("event_time").alias("day"), F.explode(strip_words("body")).alias("word"))
            .groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")))


def trending_words_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten words whose count rose most against the previous week.

    score = c(w, d) / (1 + average daily count over the seven days before),
    for words seen at least 20 times that day.  The previous-week sum is a
    range window over each word's days (at most one row per day per word).
    """
    daily = daily_word_counts(feed_messages(spark, tables_dir)).withColumn("dn", F.unix_date("day"))
    week = Window.partitionBy("word").orderBy("dn").rangeBetween(-TREND_DAYS, -1)
    scored = daily.withColumn("base", F.coalesce(F.sum("cnt").over(week), F.lit(0)) / F.lit(float(TREND_DAYS)))
    scored = scored.where(F.col("cnt") >= TREND_MIN_COUNT).withColumn("score", F.col("cnt") / (F.lit(1.0) + F.col("base")))
    top = top_k_per_group(scored, ["day"], TREND_TOP, [F.col("score").desc(), F.col("word").asc()])
    return top.select("day", "rank", "word", "cnt", "score")


_DEDUP = """m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at,
    topic NULLS FIRST, producer NULLS FIRST, event_time NULLS FIRST, body NULLS FIRST) AS rn FROM feed_messages)
  WHERE rn = 1)"""

TRENDING_WORDS_DAILY_SQL = f"""WITH {_DEDUP},
t AS (SELECT * FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
                            unnest({strip_token_list('body')}) AS word FROM m) WHERE word <> ''),
c AS (SELECT day, word, count(*) AS cnt FROM t GROUP BY 1, 2),
s AS (SELECT c.day, c.word, c.cnt,
             c.cnt / (1 + coalesce((SELECT sum(p.cnt) FROM c p WHERE p.word = c.word
                                    AND p.day BETWEEN c.day - 7 AND c.day - 1), 0) / 7.0) AS score
      FROM c WHERE c.cnt >= 20),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word)::INT AS rank, word,
             cnt::BIGINT AS cnt, score FROM s)
SELECT * FROM r WHERE rank <= 10"""


def sliding_window_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words of every 24-hour event-time window that starts on a whole UTC hour.

    Counts are made per (hour, word) first; each hourly count then joins the
    24 windows that contain its hour, so tokens are never replicated.
    """
    msgs = first_deliveries(feed_messages(spark, tables_dir))
    hourly = (msgs.select(utc_hour_start("event_time").alias("h"), F.explode(strip_words("body")).alias("word"))
              .groupBy("h", "word").agg(F.count(F.lit(1)).alias("cnt")))
    shifts = F.sequence(F.lit(0), F.lit(SLIDING_WINDOW_HOURS - 1))
    spread = hourly.select("h", "word", "cnt", F.explode(shifts).alias("k")).select(
        F.timestamp_micros(F.unix_micros("h") - F.col("k") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
        "word", "cnt")
    windows = spread.groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt"))
    top = top_k_per_group(windows, ["window_start"], SLIDING_TOP, [F.col("cnt").desc(), F.col("word").asc()])
    return top.select("window_start", "rank", "word", "cnt")


SLIDING_WINDOW_TOP_WORDS_SQL = f"""WITH {_DEDUP},
t AS (SELECT * FROM (SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS h,
                            unnest({strip_token_list('body')}) AS word FROM m) WHERE word <> ''),
hc AS (SELECT h, word, count(*) AS cnt FROM t GROUP BY 1, 2),
w AS (SELECT h - INTERVAL (k) HOUR AS window_start, word, cnt FROM hc, range(24) r(k)),
wc AS (SELECT window_start, word, sum(cnt) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word)::INT AS rank,
             word, cnt::BIGINT AS cnt FROM wc)
SELECT * FROM r WHERE rank <= 5"""


def word_burst_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each word was used unusually often in the feed."""
    checkpoint_root(spark)
    words = first_deliveries(feed_messages(spark, tables_dir)).select(utc_date("event_time").alias("day"), F.explode(strip_words("body")).alias("word"))
    return burst_periods(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True))
