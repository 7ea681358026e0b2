"""Analyses of earlier counting runs: their stored output lines and report files.

Inputs:

* ``runs``: ``run_id, job, tokenizer, reducers, output_path, started_at,
  finished_at, status``.
* ``output_lines``: ``run_id, part_name, line_no, line`` (``word<TAB>count``);
  a part file captured twice has repeated rows.
* ``report_lines``: ``run_id, report_name, line_no, line`` (``metric<TAB>value``).

Runs and reports are small; output lines grow with the vocabulary times the
number of runs and are only ever aggregated or joined on keys that spread
them (run, part, line or word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions import records as P
from wordtally.functions.time import seconds_between, utc_date

# Report fields and the metric names that carry them, per job.
REPORT_FIELDS = {
    "processing_ms": ("processing_time", "total_processing_time"),
    "total_words": ("total_words",),
    "unique_words": ("unique_words",),
    "total_lines": ("total_lines", "total_lines_processed"),
    "combiner_input_records": ("combiner_input_records",),
    "combiner_output_records": ("combiner_output_records",),
}


def unique_output_lines(output_lines: DataFrame) -> DataFrame:
    return output_lines.dropDuplicates(["run_id", "part_name", "line_no"])


def unique_report_lines(report_lines: DataFrame) -> DataFrame:
    return report_lines.dropDuplicates(["run_id", "report_name", "line_no"])


def classify_output_lines(output_lines: DataFrame) -> DataFrame:
    """Every stored output line once, with ``word``, ``cnt`` (valid lines) and ``reason`` (others)."""
    return unique_output_lines(output_lines).select(
        "run_id", "part_name", "line_no", "line", P.parsed_count_line("line").alias("p")
    ).select("run_id", "part_name", "line_no", "line", "p.word", "p.cnt", "p.reason")


def malformed_output_lines(output_lines: DataFrame) -> DataFrame:
    """``(run_id, part_name, line_no, reason, line)`` for every malformed output line."""
    return classify_output_lines(output_lines).where(F.col("reason").isNotNull()).select(
        "run_id", "part_name", "line_no", "reason", "line"
    )


def valid_output_counts(output_lines: DataFrame) -> DataFrame:
    """``(run_id, part_name, line_no, word, cnt)`` of valid output lines."""
    return classify_output_lines(output_lines).where(F.col("reason").isNull()).select(
        "run_id", "part_name", "line_no", "word", "cnt"
    )


def latest_run_per_path(runs: DataFrame) -> DataFrame:
    """Per output_path, the run whose output it holds now, plus ``runs`` on the path."""
    w = Window.partitionBy("output_path").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    per_path = Window.partitionBy("output_path")
    return (
        runs.withColumn("_r", F.row_number().over(w))
        .withColumn("runs", F.count(F.lit(1)).over(per_path))
        .where("_r = 1")
        .drop("_r")
    )


def current_outputs(runs: DataFrame) -> DataFrame:
    """Runs whose output is still in place and usable: latest on their path and SUCCEEDED."""
    return latest_run_per_path(runs).where(F.col("status") == "SUCCEEDED")


def merged_output_counts(runs: DataFrame, output_lines: DataFrame) -> DataFrame:
    """Totals per (tokenizer, word) over the current, successful outputs: ``cnt`` and ``runs``."""
    live = current_outputs(runs).select("run_id", "tokenizer")
    valid = valid_output_counts(output_lines).join(live, "run_id")
    per_run = valid.groupBy("tokenizer", "word", "run_id").agg(F.sum("cnt").alias("cnt"))
    return per_run.groupBy("tokenizer", "word").agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("runs"))


def output_holdings(runs: DataFrame, output_lines: DataFrame) -> DataFrame:
    """Per output_path: the run it holds, status, runs, usable, part files and valid lines."""
    latest = latest_run_per_path(runs).select("output_path", "run_id", "status", "runs")
    lines = classify_output_lines(output_lines)
    per_run = lines.groupBy("run_id").agg(
        F.count_distinct("part_name").alias("part_files"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("valid_lines"),
    )
    zero = F.lit(0).cast("long")
    return latest.join(per_run, "run_id", "left").select(
        "output_path", "run_id", "status", "runs",
        (F.col("status") == "SUCCEEDED").alias("usable"),
        F.coalesce("part_files", zero).alias("part_files"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
    )


def vocabulary_diff(runs: DataFrame, output_lines: DataFrame) -> DataFrame:
    """Words added, removed and kept between successive successful runs on one output path."""
    ok = runs.where(F.col("status") == "SUCCEEDED").select("run_id", "output_path", "started_at")
    w = Window.partitionBy("output_path").orderBy("started_at", "run_id")
    pairs = ok.withColumn("prev_run_id", F.lag("run_id").over(w)).where(F.col("prev_run_id").isNotNull())
    vocab = valid_output_counts(output_lines).select("run_id", "word").distinct()
    now = pairs.select("run_id", "prev_run_id").join(vocab, "run_id").withColumn("in_now", F.lit(True))
    before = (
        pairs.select("run_id", "prev_run_id")
        .join(vocab.withColumnRenamed("run_id", "prev_run_id"), "prev_run_id")
        .withColumn("in_before", F.lit(True))
    )
    both = now.join(before, ["run_id", "prev_run_id", "word"], "full")
    diff = both.groupBy("run_id").agg(
        F.count(F.when(F.col("in_now") & F.col("in_before").isNull(), True)).alias("added"),
        F.count(F.when(F.col("in_before") & F.col("in_now").isNull(), True)).alias("removed"),
        F.count(F.when(F.col("in_now") & F.col("in_before"), True)).alias("kept"),
    )
    zero = F.lit(0).cast("long")
    return pairs.join(diff, "run_id", "left").select(
        "output_path", "run_id", "prev_run_id",
        *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "kept")],
    )


def wrapped_counts(output_lines: DataFrame) -> DataFrame:
    """Lines whose count wrapped below zero in 32 bits, with the recovered 64-bit value."""
    stored = P.wrapped_count("line")
    return (
        unique_output_lines(output_lines)
        .select("run_id", "part_name", "line_no", P.count_line_word("line").alias("word"), stored.alias("stored"))
        .where(F.col("stored").isNotNull())
        .withColumn("recovered", F.col("stored") + F.lit(P.UINT32_RANGE))
    )


def report_fields(report_lines: DataFrame) -> DataFrame:
    """``(run_id, report_name, line_no, metric, value)`` of well-formed report lines."""
    return unique_report_lines(report_lines).select(
        "run_id", "report_name", "line_no",
        P.report_metric("line").alias("metric"), P.report_value("line").alias("value"),
    ).where(F.col("metric").isNotNull())


def malformed_report_lines(report_lines: DataFrame) -> DataFrame:
    """Report lines that are not ``metric<TAB>value``."""
    return unique_report_lines(report_lines).where(P.report_metric("line").isNull())


def _first_value(name: str) -> F.Column:
    hit = F.col("metric") == F.lit(name)
    return F.min_by(F.when(hit, F.col("value")), F.when(hit, F.col("line_no")))


def typed_reports(runs: DataFrame, report_lines: DataFrame) -> DataFrame:
    """One typed row per run with a report line.

    Each field takes the first line of its metric (or of the sharded job's
    name for it); a value that does not parse gives null.  Figures are taken
    as written.
    """
    # A run whose lines are all malformed still has a row.
    fields = unique_report_lines(report_lines).select(
        "run_id", "line_no", P.report_metric("line").alias("metric"), P.report_value("line").alias("value"))
    raw = {m: _first_value(m) for names in REPORT_FIELDS.values() for m in names}
    raw["output_records"] = _first_value("output_records")
    raw["combiner_reduction_ratio"] = _first_value("combiner_reduction_ratio")
    per_run = fields.groupBy("run_id").agg(*[v.alias(k) for k, v in raw.items()])
    with_job = per_run.join(runs.select("run_id", "job"), "run_id", "left")

    def pick(*names: str) -> F.Column:
        return F.coalesce(*[P.as_long(F.col(n)) for n in names])

    unique = F.when(F.col("job") == "sharded", P.as_long("output_records")).otherwise(P.as_long("unique_words"))
    return with_job.select(
        "run_id", "job",
        pick("processing_time", "total_processing_time").alias("processing_ms"),
        pick("total_words").alias("total_words"),
        unique.alias("unique_words"),
        pick("total_lines", "total_lines_processed").alias("total_lines"),
        pick("combiner_input_records").alias("combiner_input_records"),
        pick("combiner_output_records").alias("combiner_output_records"),
        P.as_percent("combiner_reduction_ratio").alias("reduction_pct"),
    )


def throughput_summary(runs: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Words per second of successful runs by job and reducer count, from their reports."""
    reports = typed_reports(runs, report_lines).select("run_id", "processing_ms", "total_words")
    ok = runs.where(F.col("status") == "SUCCEEDED").select("run_id", "job", "reducers")
    rows = ok.join(reports, "run_id").where(
        F.col("processing_ms").isNotNull() & F.col("total_words").isNotNull() & (F.col("processing_ms") > 0)
    )
    agg = rows.groupBy("job", "reducers").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_words").alias("total_words"),
        F.sum("processing_ms").alias("total_ms"),
        F.max("processing_ms").alias("max_ms"),
    )
    return agg.select(
        "job", "reducers", "runs", "total_words", "total_ms",
        (F.col("total_words") / F.col("total_ms") * F.lit(1000.0)).alias("words_per_sec"), "max_ms",
    )


def report_vs_output(runs: DataFrame, output_lines: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Reported totals of successful runs against the totals of their stored output."""
    fields = report_fields(report_lines)
    reported = fields.groupBy("run_id").agg(
        _first_value("total_words").alias("tw"),
        _first_value("unique_words").alias("uw"),
        _first_value("output_records").alias("orc"),
        F.max(F.col("metric") == "total_words").alias("has_tw"),
    ).where("has_tw")
    ok = runs.where(F.col("status") == "SUCCEEDED").select("run_id", "job")
    valid = valid_output_counts(output_lines)
    per_run = valid.groupBy("run_id").agg(
        F.sum("cnt").alias("output_words"), F.count_distinct("word").alias("output_unique")
    )
    zero = F.lit(0).cast("long")
    rep_unique = F.when(F.col("job") == "sharded", P.as_long("orc")).otherwise(P.as_long("uw"))
    joined = ok.join(reported, "run_id").join(per_run, "run_id", "left").select(
        "run_id",
        P.as_long("tw").alias("reported_words"),
        F.coalesce("output_words", zero).alias("output_words"),
        rep_unique.alias("reported_unique"),
        F.coalesce("output_unique", zero).alias("output_unique"),
    )
    return joined.select(
        "*",
        (F.col("reported_words") == F.col("output_words")).alias("words_match"),
        (F.col("reported_unique") == F.col("output_unique")).alias("unique_match"),
    )


def status_daily(runs: DataFrame) -> DataFrame:
    """Per UTC start day, job and status: runs, finished runs and their durations."""
    dur = F.when(F.col("finished_at").isNotNull(), seconds_between("finished_at", "started_at"))
    return runs.select(utc_date("started_at").alias("day"), "job", "status", "finished_at", dur.alias("d")).groupBy(
        "day", "job", "status"
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("finished_at").alias("finished"),
        F.avg("d").alias("avg_duration_s"),
        F.max("d").alias("max_duration_s"),
    )
