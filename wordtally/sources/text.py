"""Line records from text folders and from table columns.

A line record is ``(source, text)``: the file (or other group) it came from
and the line without its terminator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import is_hidden_name, text_lines


def decoded_file_path(col: Column) -> Column:
    """A file-path URI as a plain path: percent escapes decoded, '+' kept as '+'."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: ``(source, text)``.

    ``source`` is the file's fully qualified path (for example
    ``file:/data/a b.txt`` or ``hdfs://nn/data/a.txt``), not percent-encoded.

    Blank lines are rows.  Lines end at LF, CR or CRLF and a final terminator
    adds no line; a leading UTF-8 byte-order mark is dropped and ``.gz`` files
    are decompressed.  Names starting with ``_`` or ``.`` are skipped, as all
    Hadoop-style readers do.  A missing path raises ``PATH_NOT_FOUND``.

    Input should be a flat folder; ``recursive=True`` reads nested folders
    too (without turning ``k=v`` folder names into columns).
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    # Spark itself reads names like ``_k=v.txt``.
    return reader.load(path).where(~is_hidden_name("_metadata.file_name")).select(
        decoded_file_path(F.col("_metadata.file_path")).alias("source"), F.col("value").alias("text")
    )


def to_lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (),
             numbered: bool = True) -> DataFrame:
    """Line records from a column of multi-line text, keeping ``keep`` columns.

    Null or empty text gives no rows.  One final CRLF, CR or LF is removed,
    then the text is cut at each CRLF, CR or LF; empty pieces are rows.
    With ``numbered`` a ``line_no`` column numbers the lines from 1.
    """
    if numbered:
        return df.select(*keep, F.posexplode(text_lines(text_col)).alias("line_no", "text")).withColumn(
            "line_no", (F.col("line_no") + 1).cast("int")
        )
    return df.select(*keep, F.explode(text_lines(text_col)).alias("text"))
