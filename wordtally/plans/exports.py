"""Exporting counts as text files and reading the written lines back.

Each function writes to ``out_dir`` (a fresh folder under the session's
checkpoint folder when omitted) and returns what a reader of the written
files sees, so the result reflects the files, not the DataFrame that was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.layout import ALPHABET_BUCKETS
from wordtally.operators.layout import with_bucket
from wordtally.operators.stats import corpus_stats
from wordtally.plans.corpus import corpus_counts
from wordtally.plans.documents import STRIP_WORD_COUNTS_SQL, DOCUMENT_CORPUS_STATS_SQL, documents, strip_word_counts
from wordtally.plans.sql import bucket_of, current_tokens
from wordtally.session import scratch_path
from wordtally.sources import files as io
from wordtally.sources.tables import table_path
from wordtally.functions.text import text_lines

# Order of the fields of a corpus statistics report.
CORPUS_REPORT_FIELDS = ("input_files", "total_words", "unique_words", "total_lines")


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or scratch_path(spark, purpose)


def _part_number(file_col: str = "file") -> F.Column:
    return F.regexp_extract(F.col(file_col), "/part-([0-9]+)[^/]*$", 1).cast("int")


def export_sorted_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strip counts of ``documents`` as one sorted ``word<TAB>count`` file, read back.

    Returns ``(position, line)``: the 1-based line number and the line.
    """
    dst = _out(spark, out_dir, "sorted-counts")
    io.reject_overlap(spark, table_path(tables_dir, "documents"), dst)
    io.write_counts(strip_word_counts(spark, tables_dir), dst)
    return io.numbered_lines(spark, dst).select("position", "line")


def export_partitioned_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strip counts of ``documents`` as one sorted file per alphabet bucket, read back.

    Returns ``(bucket, position, line)``; the bucket is the file's number.
    """
    dst = _out(spark, out_dir, "bucket-counts")
    io.reject_overlap(spark, table_path(tables_dir, "documents"), dst)
    io.write_partitioned(with_bucket(strip_word_counts(spark, tables_dir)), dst, "bucket", ALPHABET_BUCKETS)
    return io.numbered_lines(spark, dst).select(_part_number().alias("bucket"), "position", "line")


def export_corpus_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of ``documents`` with a statistics report beside them, report read back.

    The report goes to ``<out>/_statistics``, which readers of the counts
    folder skip.  Returns ``(line_no, metric, value)``.
    """
    dst = _out(spark, out_dir, "report")
    io.reject_overlap(spark, table_path(tables_dir, "documents"), dst)
    io.write_counts(strip_word_counts(spark, tables_dir), dst)
    docs = documents(spark, tables_dir, "source", "text")
    stats = corpus_stats(docs, mode="strip", line_count=F.coalesce(F.size(text_lines("text")), F.lit(0)))
    report_dir = f"{dst}/{io.REPORT_FOLDER}"
    io.write_report(stats, report_dir, [(name, F.col(name)) for name in CORPUS_REPORT_FIELDS])
    fields = F.split(F.col("line"), "\t", 2)
    return io.numbered_lines(spark, report_dir).select(
        F.col("position").cast("int").alias("line_no"),
        fields.getItem(0).alias("metric"),
        fields.getItem(1).alias("value"),
    )


def range_partitioned_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             files: int | None = None) -> DataFrame:
    """Current-corpus strip counts written as several sorted files per alphabet bucket, read back.

    Returns ``(bucket, word, cnt)`` with the bucket taken from the folder.
    """
    dst = _out(spark, out_dir, "range-export")
    io.write_range_partitioned(with_bucket(corpus_counts(spark, tables_dir)), dst, "bucket", files)
    back = spark.read.text(dst)
    fields = F.split(F.col("value"), "\t")
    return back.select(
        F.col("bucket").cast("int").alias("bucket"),
        fields.getItem(0).alias("word"),
        fields.getItem(1).cast("long").alias("cnt"),
    )


EXPORT_PARTITIONED_COUNTS_SQL = f"""WITH c AS ({STRIP_WORD_COUNTS_SQL})
SELECT {bucket_of('word')} AS bucket, row_number() OVER (PARTITION BY {bucket_of('word')} ORDER BY word)::BIGINT AS position,
       word || chr(9) || cnt AS line FROM c"""

EXPORT_CORPUS_REPORT_SQL = f"""WITH s AS ({DOCUMENT_CORPUS_STATS_SQL})
SELECT 1::INT AS line_no, 'input_files' AS metric, input_files::VARCHAR AS value FROM s
UNION ALL SELECT 2, 'total_words', total_words::VARCHAR FROM s
UNION ALL SELECT 3, 'unique_words', unique_words::VARCHAR FROM s
UNION ALL SELECT 4, 'total_lines', total_lines::VARCHAR FROM s"""

RANGE_PARTITIONED_EXPORT_SQL = f"""WITH {current_tokens('strip')}
SELECT {bucket_of('word')} AS bucket, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""
