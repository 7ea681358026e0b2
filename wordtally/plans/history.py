"""Every word's past totals, kept up to date as files arrive and are replaced.

The history has one row per word and day on which its total changed, so the
counts as of any date are the rows valid on it.  A file version counts from
the day it was written until the day a newer version of its path replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.time import utc_date
from wordtally.plans.corpus import corpus_tables
from wordtally.plans.maintenance import file_word_counts, visible_versions
from wordtally.plans.sql import clean_token_list
from wordtally.session import checkpoint_root, scratch_path
from wordtally.sources.slots import SlotTable

VERSIONS = "file_id bigint, path string, modified_at timestamp, until date, batch string"
HISTORY = "word string, valid_from date, valid_to date, cnt bigint, change bigint"


def add_files(spark: SparkSession, files: DataFrame, lines: DataFrame, table_dir: str) -> None:
    """Brings the history below ``table_dir`` up to date with the file versions it has not seen, as one change.

    Only the new versions' lines are counted.  Their counts are stored by batch, and the batches that hold a
    version which is now replaced are read to take its words off again.  Versions may arrive in any order;
    one that was replaced on the day it was written never counts.
    """
    checkpoint_root(spark)
    store = SlotTable(spark, table_dir)
    known = store.part("versions")
    if known is None:
        known = spark.createDataFrame([], VERSIONS)
    landed = visible_versions(files).where(F.col("modified_at").isNotNull()).select("file_id", "path", "modified_at").join(
        known, "file_id", "left_anti")
    batch = f"counts-{store.manifest()['number'] + 1:08d}"
    # Days are known only for the paths that got a new version; the others keep theirs.
    touched = known.join(landed.select("path").distinct(), "path", "left_semi")
    seen = touched.select("file_id", "path", "modified_at", "batch", F.col("until").alias("was_until")).unionByName(
        landed.withColumns({"batch": F.lit(None).cast("string"), "was_until": F.lit(None).cast("date")}).withColumn("new", F.lit(True)),
        allowMissingColumns=True)
    since = utc_date("modified_at")
    spans = seen.withColumns({
        "since": since, "until": F.lead(since).over(Window.partitionBy("path").orderBy("modified_at", "file_id"))})
    counts_now = F.col("new") & (F.col("until").isNull() | (F.col("until") > F.col("since")))
    spans = spans.withColumn("batch", F.when(counts_now, F.lit(batch)).otherwise(F.col("batch"))).checkpoint(eager=True)
    if spans.isEmpty():
        return

    counted = store.write_part(file_word_counts(lines, spans.where(F.col("new") & F.col("batch").isNotNull()), ["file_id"]))
    # A version adds its counts on its first day and takes them off on the day it is replaced.
    entry = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("sign"))
    moves = spans.where("batch is not null and (new or not until <=> was_until)").select("file_id", "batch", F.explode(F.array(
        entry(F.when(F.col("new"), F.col("since")), 1), entry(F.col("until"), -1), entry(F.col("was_until"), 1))).alias("move")).where(
        "move.day is not null").select("file_id", "batch", "move.*")
    earlier = [r.batch for r in moves.where(F.col("batch") != batch).select("batch").distinct().collect()]  # one name per batch
    counts = store.unseen_part(counted)
    for name in earlier:
        counts = counts.unionByName(store.part(name))
    changes = counts.join(moves, "file_id").select("word", "day", (F.col("cnt") * F.col("sign")).alias("change"))
    old = store.part("history")
    if old is not None:
        changes = changes.unionByName(old.select("word", F.col("valid_from").alias("day"), "change"))
    changes = changes.groupBy("word", "day").agg(F.sum("change").alias("change")).where("change != 0")
    # A word has at most one row per day here, however frequent it is.
    days = Window.partitionBy("word").orderBy("day")
    history = changes.select("word", F.col("day").alias("valid_from"), F.lead("day").over(days).alias("valid_to"),
                             F.sum("change").over(days).alias("cnt"), "change")
    columns = ["file_id", "path", "modified_at", "until", "batch"]
    versions = known.join(spans.select("file_id"), "file_id", "left_anti").select(*columns).unionByName(spans.select(*columns))
    store.show_parts(**{batch: counted, "history": store.write_part(history), "versions": store.write_part(versions)})


def word_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(word, valid_from, valid_to, cnt)``: the stored history; ``valid_to`` is null for totals that still hold."""
    stored = SlotTable(spark, table_dir).part("history")
    if stored is None:
        stored = spark.createDataFrame([], HISTORY)
    return stored.select("word", "valid_from", "valid_to", "cnt")


def counts_as_of(spark: SparkSession, table_dir: str, day: str) -> DataFrame:
    """``(word, cnt)`` of the corpus at the end of the UTC ``day`` (``yyyy-mm-dd``), from the stored history alone."""
    at = F.lit(day).cast("date")
    return word_history(spark, table_dir).where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)) & (F.col("cnt") > 0)).select("word", "cnt")


def word_count_history_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add the listed files to the history below ``table_dir`` (a new one by default) and return it as stored."""
    table_dir = table_dir or scratch_path(spark, "word-history")
    add_files(spark, *corpus_tables(spark, tables_dir), table_dir)
    return word_history(spark, table_dir)


# Counts the whole corpus again as of every day on which a file was written.
WORD_COUNT_HISTORY_SQL = f"""WITH v AS (
  SELECT file_id, path, modified_at, CAST(timezone('UTC', modified_at) AS DATE) AS day FROM corpus_files
  WHERE NOT (file_name LIKE '\\_%' ESCAPE '\\' OR file_name LIKE '.%')),
days AS (SELECT DISTINCT day FROM v),
listed AS (SELECT days.day, file_id FROM days JOIN v ON v.day <= days.day
           QUALIFY row_number() OVER (PARTITION BY days.day, path ORDER BY modified_at DESC, file_id DESC) = 1),
l AS (SELECT DISTINCT ON (file_id, byte_offset) file_id, text FROM corpus_lines),
c AS (SELECT file_id, word, count(*) AS n FROM (SELECT file_id, unnest({clean_token_list('text', 'strip')}) AS word FROM l) GROUP BY ALL),
t AS (SELECT day, word, sum(n) AS cnt FROM listed JOIN c USING (file_id) GROUP BY ALL),
g AS (SELECT word, day, coalesce(cnt, 0) AS cnt FROM (SELECT DISTINCT word FROM t) CROSS JOIN days LEFT JOIN t USING (word, day)),
d AS (SELECT *, lag(cnt, 1, 0) OVER (PARTITION BY word ORDER BY day) AS before FROM g)
SELECT word, day AS valid_from, lead(day) OVER (PARTITION BY word ORDER BY day) AS valid_to, cnt::BIGINT AS cnt
FROM d WHERE cnt <> before"""
