"""Reading the input tables of a tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a query names are read; Catalyst prunes the rest at the scan
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.session import scratch_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a compressed table below the checkpoint folder, much smaller than a checkpoint of them."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
