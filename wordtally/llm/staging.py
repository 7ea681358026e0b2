"""Intermediate tables that several later steps read.

They are written as Parquet below the session's shared checkpoint folder, so
the work behind them is done once, any executor can read them, and a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """Identifies a document even where ids are missing or repeated: its id and 128 bits of its text.

    Rows with one key hold the same id and text.  Equal keys join also where the id is null.
    """
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("a"),
                    F.xxhash64(F.lit(7), F.col("text")).alias("b"))


def uniform_sample(df: DataFrame, key: Column, most: int, size: int) -> DataFrame:
    """About ``most`` of the ``size`` rows of ``df``, and never more: those with the smallest hashes ``key``.

    A share of the hashes is cut off first, so that what tasks send on does not grow with their number.
    """
    share = min(1.0, 1.2 * most / max(size, 1))
    return df.where(F.pmod(key, F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(key).limit(most)
