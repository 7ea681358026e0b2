"""Writing counts and reports as text files, and reading written lines back in order.

Formats:

* counts: ``word<TAB>count`` lines, no header, ascending by word bytes within
  each file (``10`` < ``9`` < ``a``);
* reports: ``metric<TAB>value`` lines in a fixed order, written to a folder
  whose name starts with ``_`` so that readers of the counts folder skip it.

File operations go through the Hadoop FileSystem of the target path, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root
from wordtally.sources.text import decoded_file_path

REPORT_FOLDER = "_statistics"
PERFORMANCE_REPORT_FOLDER = "_performance-report"
COUNTS_SCHEMA = "word string, cnt bigint"


# --- paths ----------------------------------------------------------------------------------------

def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme, authority, absolute)."""
    fs, hpath = _jvm_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` when the input folder is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def reject_overlap(spark: SparkSession, src: str, dst: str) -> None:
    """Refuse an output folder equal to, inside, or containing the input.

    Overwriting such a folder would delete the input before it is read.
    """
    a, b = qualified(spark, src) + "/", qualified(spark, dst) + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"output path {dst} overlaps input path {src}")


# --- writing --------------------------------------------------------------------------------------

def count_lines(counts: DataFrame) -> Column:
    return F.concat_ws("\t", F.col("word"), F.col("cnt").cast("string"))


def write_counts(counts: DataFrame, path: str) -> None:
    """One file of ``word<TAB>count`` lines sorted by word, replacing earlier output.

    A single file has one writer, which sorts the counts it receives (and
    spills to disk as needed), so the order never depends on where partitions
    lie.  For very large vocabularies use :func:`write_range_partitioned`.
    """
    (counts.repartition(1).sortWithinPartitions("word").select(count_lines(counts).alias("value"))
     .write.mode("overwrite").text(path))


def write_partitioned(counts: DataFrame, path: str, by: str, n: int) -> None:
    """One sorted counts file per value 0..n-1 of ``by``, replacing earlier output.

    ``repartitionById`` sends the rows labelled k to partition k, so file
    ``part-0000k-...`` holds exactly label k (an empty label writes no file).
    """
    (counts.repartitionById(n, F.col(by)).sortWithinPartitions("word")
     .select(count_lines(counts).alias("value")).write.mode("overwrite").text(path))


def write_range_partitioned(counts: DataFrame, path: str, by: str = "bucket", files: int | None = None) -> None:
    """Counts under one folder per ``by`` value, as several sorted files per folder.

    Rows are range-partitioned on (``by``, word), so each file covers a
    contiguous word range, files within a folder follow each other in name
    order, and all tasks write in parallel.
    """
    n = files or counts.sparkSession.sparkContext.defaultParallelism
    (counts.repartitionByRange(n, by, "word").sortWithinPartitions(by, "word")
     .select(by, count_lines(counts).alias("value"))
     .write.mode("overwrite").partitionBy(by).text(path))


def report_rows(stats: DataFrame, fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """``(line_no, metric, value)`` rows of a one-row statistics result, in field order."""
    entries = [
        F.struct(F.lit(i + 1).alias("line_no"), F.lit(name).alias("metric"),
                 F.coalesce(value.cast("string"), F.lit("")).alias("value"))
        for i, (name, value) in enumerate(fields)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def write_report(stats: DataFrame, path: str, fields: Sequence[tuple[str, Column]]) -> None:
    """Write ``metric<TAB>value`` lines of a one-row result to the folder ``path``."""
    rows = report_rows(stats, fields)
    (rows.coalesce(1).sortWithinPartitions("line_no")
     .select(F.concat_ws("\t", "metric", "value").alias("value"))
     .write.mode("overwrite").text(path))


# --- reading back ---------------------------------------------------------------------------------

def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with their 1-based position in their file.

    Returns ``(file, position, line)``.  Positions are computed without
    gathering a file into one task: each split's rows are contiguous in the
    monotonically increasing id of its partition, the splits of each file are
    counted (one small row per split) and each row adds the rows of the
    earlier splits of its file.  The scan is stored first, so both steps see the same splits.
    """
    checkpoint_root(spark)
    raw = spark.read.text(path).select(
        decoded_file_path(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    splits = raw.groupBy("file", "block").agg(F.min("mid").alias("first_mid"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("before", F.coalesce(before, F.lit(0)))
    # One row per split: Catalyst broadcasts it when its size estimate allows.
    return raw.join(offsets.select("file", "block", "first_mid", "before"), ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("mid") - F.col("first_mid") + 1).alias("position"),
        "line",
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts written as ``word<TAB>count`` lines, typed ``(word string, cnt bigint)``."""
    return spark.read.schema(COUNTS_SCHEMA).option("sep", "\t").option("header", "false").csv(path)
