"""The three word-count jobs over a folder of text files.

* :func:`run_basic`: strip tokens, one sorted counts file, a statistics report.
* :func:`run_alphabet`: strip tokens, four alphabet-range files, a combiner
  and per-bucket load report.
* :func:`run_sharded`: split tokens, ``n`` hash-shard files, a performance
  report.

Each job checks its paths first (a missing input fails before the output is
touched; an output equal to, inside or containing the input is refused),
then reads and tokenizes the text exactly once: a single aggregation yields
the per-file word counts (what a combiner would emit) together with per-file
line counts, as marker rows with a null word.  That aggregate is far smaller
than the text; it is checkpointed to the shared checkpoint folder, and the
count files, the statistics and the report are all derived from it.

Input folders are read recursively (a corpus is usually a tree of folders);
names starting with ``_`` or ``.`` are skipped at every level.

Each job returns its report figures as a one-row DataFrame; the report file
itself also carries timing fields, which describe the run, not the data.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.layout import ALPHABET_BUCKETS, alphabet_bucket, hash_shard
from wordtally.functions.text import words
from wordtally.operators.stats import reduction_pct
from wordtally.session import checkpoint_root
from wordtally.sources import files as io
from wordtally.sources.text import read_lines


def file_partials(lines: DataFrame, mode: str, per_file_words: bool = True) -> DataFrame:
    """``(source, word, cnt)``: word counts per file, and line counts per file as null-word rows.

    With ``per_file_words=False`` word rows are counted over the whole corpus
    (``source`` null) and only the line markers keep their file.
    """
    toks = F.coalesce(words("text", mode), F.array().cast("array<string>"))
    exploded = lines.select("source", F.explode(F.array_prepend(toks, F.lit(None).cast("string"))).alias("word"))
    if not per_file_words:
        exploded = exploded.select(F.when(F.col("word").isNull(), F.col("source")).alias("source"), "word")
    return exploded.groupBy("source", "word").agg(F.count(F.lit(1)).alias("cnt"))


def _prepare(spark: SparkSession, src: str, dst: str) -> None:
    io.require_input(spark, src)
    io.reject_overlap(spark, src, dst)
    checkpoint_root(spark)


def _word_counts(partials: DataFrame) -> DataFrame:
    return partials.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _elapsed_ms(start: float) -> int:
    return int((time.time() - start) * 1000)


def run_basic(spark: SparkSession, src: str, dst: str, recursive: bool = True) -> DataFrame:
    """Strip-token counts of the text files in ``src`` as one sorted file in ``dst``.

    Writes ``<dst>/_statistics`` with input_files, processing_time,
    total_words, unique_words and total_lines; returns
    ``(input_files, total_lines, total_words, unique_words)``.
    """
    start = time.time()
    _prepare(spark, src, dst)
    partials = file_partials(read_lines(spark, src, recursive), "strip", per_file_words=False).checkpoint(eager=True)
    io.write_counts(_word_counts(partials), dst)
    # Word rows of the partials are already one per word here, so every figure
    # comes from one aggregation over the checkpointed partials.
    marker = F.col("word").isNull()
    zero = F.lit(0).cast("long")
    figures = partials.agg(
        F.count_distinct(F.when(marker, F.col("source"))).alias("input_files"),
        F.coalesce(F.sum(F.when(marker, F.col("cnt"))), zero).alias("total_lines"),
        F.coalesce(F.sum(F.when(~marker, F.col("cnt"))), zero).alias("total_words"),
        F.count("word").alias("unique_words"),
    )
    report = figures.withColumn("processing_time", F.lit(_elapsed_ms(start)).cast("long"))
    io.write_report(report, f"{dst}/{io.REPORT_FOLDER}", [
        ("input_files", F.col("input_files")),
        ("processing_time", F.col("processing_time")),
        ("total_words", F.col("total_words")),
        ("unique_words", F.col("unique_words")),
        ("total_lines", F.col("total_lines")),
    ])
    return figures


def run_alphabet(spark: SparkSession, src: str, dst: str, recursive: bool = True) -> DataFrame:
    """Strip-token counts of ``src`` as four alphabet-range files in ``dst``.

    File k holds the words of bucket k (a-f, g-n, o-s, t-z; others in 0),
    sorted.  Writes a nine-line ``<dst>/_statistics`` and returns the
    combiner, per-bucket and total figures.
    """
    start = time.time()
    _prepare(spark, src, dst)
    partials = file_partials(read_lines(spark, src, recursive), "strip").checkpoint(eager=True)
    io.write_partitioned(_word_counts(partials).withColumn("bucket", alphabet_bucket("word")), dst, "bucket",
                         ALPHABET_BUCKETS)
    # Bucket sums are additive, so they are taken over the per-file rows
    # directly: all figures come from one aggregation over the partials.
    word_rows = partials.where(F.col("word").isNotNull()).withColumn("bucket", alphabet_bucket("word"))
    zero = F.lit(0).cast("long")
    figures = word_rows.agg(
        F.coalesce(F.sum("cnt"), zero).alias("combiner_input_records"),
        F.count(F.lit(1)).alias("combiner_output_records"),
        *[F.coalesce(F.sum(F.when(F.col("bucket") == k, F.col("cnt"))), zero).alias(f"partition_{k}_records")
          for k in range(ALPHABET_BUCKETS)],
        F.coalesce(F.sum("cnt"), zero).alias("total_words"),
        F.count_distinct("word").alias("unique_words"),
    )
    report = figures.withColumn("processing_time", F.lit(_elapsed_ms(start)).cast("long"))
    io.write_report(report, f"{dst}/{io.REPORT_FOLDER}", [
        ("combiner_input_records", F.col("combiner_input_records")),
        ("combiner_output_records", F.col("combiner_output_records")),
        *[(f"partition_{k}_records", F.col(f"partition_{k}_records")) for k in range(ALPHABET_BUCKETS)],
        ("total_words", F.col("total_words")),
        ("unique_words", F.col("unique_words")),
        ("processing_time", F.col("processing_time")),
    ])
    return figures


def run_sharded(spark: SparkSession, src: str, dst: str, n: int = 4, recursive: bool = True) -> DataFrame:
    """Split-token counts of ``src`` as ``n`` hash-shard files in ``dst``, with a performance report.

    Writes a twelve-line ``<dst>/_performance-report`` (elapsed time, map
    task count, tokens per second, ratio with two decimals and ``%``) and
    returns the data figures.
    """
    start = time.time()
    _prepare(spark, src, dst)
    lines = read_lines(spark, src, recursive)
    map_tasks = lines.rdd.getNumPartitions()
    partials = file_partials(lines, "split").checkpoint(eager=True)
    io.write_partitioned(_word_counts(partials).withColumn("shard", hash_shard("word", n)), dst, "shard", n)
    marker = F.col("word").isNull()
    zero = F.lit(0).cast("long")
    totals = partials.agg(
        F.coalesce(F.sum(F.when(~marker, F.col("cnt"))), zero).alias("tokens"),
        F.count("word").alias("pairs"),
        F.count_distinct("word").alias("words"),
        F.coalesce(F.sum(F.when(marker, F.col("cnt"))), zero).alias("lines"),
    )
    figures = totals.select(
        F.lit(n).cast("int").alias("reduce_tasks_count"),
        F.col("tokens").alias("input_records"),
        F.col("words").alias("output_records"),
        F.col("tokens").alias("total_words"),
        F.lit(True).alias("combiner_enabled"),
        F.col("tokens").alias("combiner_input_records"),
        F.col("pairs").alias("combiner_output_records"),
        F.col("lines").alias("total_lines_processed"),
        reduction_pct("tokens", "pairs").alias("combiner_reduction_ratio"),
    )
    elapsed = _elapsed_ms(start)
    speed = F.format_string("%.2f", F.col("total_words") / F.greatest(F.lit(elapsed), F.lit(1)) * F.lit(1000.0))
    ratio = F.format_string("%.2f%%", F.col("combiner_reduction_ratio"))
    io.write_report(figures, f"{dst}/{io.PERFORMANCE_REPORT_FOLDER}", [
        ("total_processing_time", F.lit(elapsed)),
        ("map_tasks_count", F.lit(map_tasks)),
        ("reduce_tasks_count", F.col("reduce_tasks_count")),
        ("input_records", F.col("input_records")),
        ("output_records", F.col("output_records")),
        ("total_words", F.col("total_words")),
        ("combiner_enabled", F.col("combiner_enabled")),
        ("combiner_input_records", F.col("combiner_input_records")),
        ("combiner_output_records", F.col("combiner_output_records")),
        ("processing_speed_records_per_sec", speed),
        ("total_lines_processed", F.col("total_lines_processed")),
        ("combiner_reduction_ratio", F.when(F.col("combiner_reduction_ratio").isNotNull(), ratio)),
    ])
    return figures


def shard_file_preview(spark: SparkSession, dst: str, shard: int = 0, limit: int = 20) -> DataFrame:
    """The first ``limit`` lines of shard ``shard``'s file of a job output, as ``(word, cnt)``."""
    lines = io.numbered_lines(spark, dst)
    mine = lines.where(F.regexp_extract("file", "/part-([0-9]+)[^/]*$", 1).cast("int") == shard)
    first = mine.where(F.col("position") <= limit).orderBy("position")
    return first.select(
        F.split("line", "\t").getItem(0).alias("word"), F.split("line", "\t").getItem(1).cast("long").alias("cnt")
    )
