"""What earlier runs read: the file versions behind an output, recounts of it, and whether it is stale.

``run_inputs`` holds one row per file a run opened (``run_id, path, byte_size,
modified_at``), as the file was at that moment; repeated rows are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import is_hidden_name, words
from wordtally.operators.runs import latest_run_per_path, valid_output_counts
from wordtally.sources.corpus import current_files, unique_lines
from wordtally.sources.tables import stored


def input_versions(run_inputs: DataFrame, files: DataFrame) -> DataFrame:
    """``(run_id, path, file_id, byte_size, modified_at)``: the listed version of each file that a run opened.

    A version is known by its path, size and write time (the larger ``file_id``
    if listed twice); ``file_id`` is null where no listed version fits.
    """
    version = ["path", "byte_size", "modified_at"]
    listed = files.groupBy(*version).agg(F.max("file_id").alias("file_id"))
    opened = run_inputs.select("run_id", *version).dropDuplicates(["run_id", "path"])
    return opened.join(listed, version, "left").select("run_id", "path", "file_id", "byte_size", "modified_at")


def recount_check(runs: DataFrame, run_inputs: DataFrame, files: DataFrame, lines: DataFrame,
                  output_lines: DataFrame) -> DataFrame:
    """Recount what each successful run read and compare it word by word with the run's stored output.

    Each file version is tokenized once per tokenizer, however many runs read
    it; the runs then add up the counts of their files.  ``lost_files`` are inputs
    whose version is no longer listed: they cannot be recounted, so such a run never ``matches``.
    """
    ok = runs.where(F.col("status") == "SUCCEEDED").select("run_id", "tokenizer")
    read = input_versions(run_inputs, files).join(ok, "run_id").select("run_id", "tokenizer", "file_id")
    # Stored, so that Spark knows how small the list is and sends it to the lines, not the lines to it.
    wanted = stored(read.where(F.col("file_id").isNotNull()).select("tokenizer", "file_id").distinct(), "files-to-recount")
    # Only the lines of these files are shuffled to remove copies.
    text = unique_lines(lines.select("file_id", "byte_offset", "text").join(wanted, "file_id", "left_semi"))
    tokens = F.when(F.col("tokenizer") == "split", words("text", "split")).otherwise(words("text", "strip"))
    per_file = text.join(wanted, "file_id").select("tokenizer", "file_id", F.explode(tokens).alias("word")).groupBy(
        "tokenizer", "file_id", "word").agg(F.count(F.lit(1)).alias("cnt"))
    expected = per_file.join(read, ["tokenizer", "file_id"]).groupBy("run_id", "word").agg(F.sum("cnt").alias("expected"))
    reported = valid_output_counts(output_lines).join(ok.select("run_id"), "run_id").groupBy("run_id", "word").agg(
        F.sum("cnt").alias("stored"))
    per_run = expected.join(reported, ["run_id", "word"], "full").groupBy("run_id").agg(
        F.sum("expected").alias("expected_words"),
        F.sum("stored").alias("stored_words"),
        F.count("expected").alias("expected_unique"),
        F.count("stored").alias("stored_unique"),
        F.count(F.when(F.col("stored").isNull(), True)).alias("missing_words"),
        F.count(F.when(F.col("expected").isNull(), True)).alias("extra_words"),
        F.count(F.when(F.col("expected") != F.col("stored"), True)).alias("differing_counts"),
    )
    lost = read.where(F.col("file_id").isNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("lost_files"))
    figures = ("expected_words", "stored_words", "expected_unique", "stored_unique", "missing_words", "extra_words",
               "differing_counts", "lost_files")
    report = ok.select("run_id").join(per_run, "run_id", "left").join(lost, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in figures])
    return report.withColumn("matches", (F.col("missing_words") == 0) & (F.col("extra_words") == 0)
                             & (F.col("differing_counts") == 0) & (F.col("lost_files") == 0))


def parent_folders(path: str = "path") -> Column:
    """Every folder above a file, from the top down: an empty name, ``/a`` and ``/a/b`` for ``/a/b/c.txt``."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def input_audit(runs: DataFrame, run_inputs: DataFrame, files: DataFrame, corpus_root: str) -> DataFrame:
    """What each run below ``corpus_root`` read, against what lay in its input folder when it started.

    ``(run_id, path, status, due_file_id, finding)``: one row for each path that was
    due or read.  Due is the newest visible version written by the run's start.
    ``finding`` is ``current``, ``outdated`` (an earlier version was read),
    ``changed`` (size or time fit no earlier one), ``unread`` or ``unknown`` (read, but not due).

    Files meet runs by equal folder names, so no file is compared with runs that read other folders.
    """
    runs = runs.where(F.col("input_path").startswith(f"{corpus_root}/")).select("run_id", "status", "input_path", "started_at")
    newest = F.max(F.struct("modified_at", "file_id", "byte_size")).alias("due")
    listed = files.where(~is_hidden_name("file_name") & F.col("path").contains("/")).select(
        "path", "modified_at", "file_id", "byte_size", F.explode(parent_folders()).alias("input_path"))
    due = listed.join(runs, "input_path").where(F.col("modified_at") <= F.col("started_at")).groupBy("run_id", "path").agg(newest)
    read = run_inputs.dropDuplicates(["run_id", "path"]).join(runs.select("run_id"), "run_id", "left_semi").select(
        "run_id", "path", F.struct("modified_at", "byte_size").alias("read"))
    same = (F.col("read.modified_at") == F.col("due.modified_at")) & (F.col("read.byte_size") == F.col("due.byte_size"))
    finding = (F.when(F.col("read").isNull(), "unread").when(F.col("due").isNull(), "unknown").when(same, "current")
               .when(F.col("read.modified_at") < F.col("due.modified_at"), "outdated").otherwise("changed"))
    return due.join(read, ["run_id", "path"], "full").join(runs.select("run_id", "status"), "run_id").select(
        "run_id", "path", "status", F.col("due.file_id").alias("due_file_id"), finding.alias("finding"))


def stale_outputs(runs: DataFrame, run_inputs: DataFrame, files: DataFrame, corpus_root: str) -> DataFrame:
    """Per output path, how the files of its input folder have changed since its latest run, and whether to run again.

    Covers outputs whose latest run read a folder below ``corpus_root``.  ``added`` and
    ``removed`` paths are those only there now and only read then; ``changed``
    ones differ in size or write time.  A running job is left alone; one that did
    not succeed always runs again.

    Folders are counted once and runs look only at the files they read, so
    outputs that share a large folder do not multiply its files.
    """
    latest = latest_run_per_path(runs).where(F.col("input_path").startswith(f"{corpus_root}/")).select(
        "output_path", "run_id", "input_path", "status")
    now = current_files(files).select("path", F.col("byte_size").alias("size_now"), F.col("modified_at").alias("time_now"))
    folders = now.where(F.col("path").contains("/")).select(F.explode(parent_folders()).alias("input_path")).groupBy(
        "input_path").agg(F.count(F.lit(1)).alias("files_now"))
    read = run_inputs.dropDuplicates(["run_id", "path"]).join(latest.select("run_id", "input_path"), "run_id").join(
        now, "path", "left")
    there = F.col("size_now").isNotNull() & F.col("path").startswith(F.concat("input_path", F.lit("/")))
    differs = (F.col("size_now") != F.col("byte_size")) | (F.col("time_now") != F.col("modified_at"))
    per_run = read.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files_read"), F.count(F.when(there, True)).alias("both"),
        F.count(F.when(there & differs, True)).alias("changed"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    plan = latest.join(per_run, "run_id", "left").join(folders, "input_path", "left").select(
        "output_path", "run_id", "input_path", "status", (count("files_now") - count("both")).alias("added"),
        (count("files_read") - count("both")).alias("removed"), count("changed").alias("changed"))
    stale = F.col("added") + F.col("removed") + F.col("changed") > 0
    return plan.withColumn("rerun", (F.col("status") != "RUNNING") & ((F.col("status") != "SUCCEEDED") | stale))
