"""Where the lines of the corpus are cleared of copies and counted, on tables made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtally.plans.maintenance import file_word_counts
from wordtally.sources.corpus import STRETCH_BITS, unique_lines


def test_lines_of_a_stretch_meet_in_one_task_and_large_files_in_several(spark):
    lines = spark.range(2000).select((F.col("id") % 4).alias("file_id"), (F.floor(F.col("id") / 4) * 40_000).alias("byte_offset"),
                                     F.concat(F.lit("line "), "id").alias("text"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = unique_lines(lines.unionByName(lines.limit(300))).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len({(r.file_id, r.byte_offset) for r in rows}) == len(rows) == 2000
    tasks_of_stretch, tasks_of_file = {}, {}
    for r in rows:
        tasks_of_stretch.setdefault((r.file_id, r.byte_offset >> STRETCH_BITS), set()).add(r.task)
        tasks_of_file.setdefault(r.file_id, set()).add(r.task)
    assert all(len(tasks) == 1 for tasks in tasks_of_stretch.values())
    assert all(len(tasks) > 1 for tasks in tasks_of_file.values())


def test_text_is_not_shuffled_to_meet_a_short_list_of_files(spark, tmp_path):
    spark.createDataFrame([(1, 0, "a b a"), (1, 6, "b"), (1, 6, "b"), (2, 0, "c")], "file_id long, byte_offset long, text string").write.parquet(
        f"{tmp_path}/lines")
    versions = spark.createDataFrame([(1, "x")], "file_id long, path string")  # a list whose size Spark does not know
    counts = file_word_counts(spark.read.parquet(f"{tmp_path}/lines"), versions, ["path", "file_id"])
    assert "SortMergeJoin" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in counts.collect()) == [("x", 1, "a", 2), ("x", 1, "b", 2)]
