"""Unit checks of the distributed building blocks: global rank, components, split-aware line numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from wordtally.sources.files import numbered_lines


def test_line_positions_across_several_splits(spark, tmp_path):
    d = tmp_path / "big"
    os.makedirs(d)
    lines = [f"{i:06d} " + "x" * (i % 50) for i in range(20000)]
    (d / "one.txt").write_text("\n".join(lines) + "\n")
    (d / "two.txt").write_text("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = numbered_lines(spark, str(d))
        splits = spark.read.text(str(d)).select(F.col("_metadata.file_block_start")).distinct().count()
        assert splits > 5
        got = sorted((r.position, r.line) for r in df.where(F.col("file").endswith("one.txt")).collect())
        assert got == list(enumerate(lines, start=1))
        assert sorted((r.position, r.line) for r in df.where(F.col("file").endswith("two.txt")).collect()) == [
            (1, "a"), (2, "b")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
