"""Export layouts and the stored-table jobs: order, replacement, restart and order independence."""

from __future__ import annotations

import glob
import os
from wordtally.plans import documents, exports, maintenance
from wordtally.plans.corpus import corpus_counts, corpus_tables


def file_lines(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_sorted_export_is_one_sorted_file_replacing_older_output(spark, sf001, tmp_path):
    dst = str(tmp_path / "sorted")
    exports.export_sorted_counts(spark, sf001, dst)        # an earlier run's output
    rows = exports.export_sorted_counts(spark, sf001, dst).collect()
    files = glob.glob(f"{dst}/part-*")
    assert len(files) == 1
    lines = file_lines(files[0])
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode())
    assert sorted((r.position, r.line) for r in rows) == list(enumerate(lines, start=1))


def test_partitioned_files_concatenate_to_sorted_export(spark, sf001, tmp_path):
    exports.export_sorted_counts(spark, sf001, str(tmp_path / "one"))
    exports.export_partitioned_counts(spark, sf001, str(tmp_path / "four"))
    (single,) = glob.glob(str(tmp_path / "one" / "part-*"))
    parts = sorted(glob.glob(str(tmp_path / "four" / "part-*")))
    assert 1 <= len(parts) <= 4
    assert [line for p in parts for line in file_lines(p)] == file_lines(single)


def test_range_export_files_are_sorted_and_disjoint(spark, sf001, tmp_path):
    dst = str(tmp_path / "range")
    rows = exports.range_partitioned_export(spark, sf001, dst, files=6).collect()
    counts = {r.word: r.cnt for r in corpus_counts(spark, sf001).collect()}
    assert {r.word: r.cnt for r in rows} == counts and len(rows) == len(counts)
    for folder in glob.glob(f"{dst}/bucket=*"):
        previous_last = None
        for f in sorted(glob.glob(f"{folder}/part-*")):
            words = [line.split("\t")[0] for line in file_lines(f)]
            assert words == sorted(words)
            if previous_last is not None and words:
                assert previous_last < words[0]
            previous_last = words[-1] if words else previous_last


def test_report_folder_is_hidden_from_count_readers(spark, sf001, tmp_path):
    dst = str(tmp_path / "rep")
    rows = exports.export_corpus_report(spark, sf001, dst).orderBy("line_no").collect()
    assert [r.metric for r in rows] == ["input_files", "total_words", "unique_words", "total_lines"]
    assert os.path.isdir(f"{dst}/_statistics")
    assert spark.read.text(dst).count() == documents.strip_word_counts(spark, sf001).count()


def test_incremental_counts_resume_after_a_stop(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    files, lines = corpus_tables(spark, sf001)
    maintenance.incremental_word_counts(spark, files, lines, state, "week", max_batches=3)
    assert len([n for n in os.listdir(state) if n.startswith("batch-")]) == 3
    resumed = {r.word: r.cnt for r in maintenance.incremental_word_counts(spark, files, lines, state, "week").collect()}
    again = {r.word: r.cnt for r in maintenance.incremental_word_counts(spark, files, lines, state, "week").collect()}
    exact = {r.word: r.cnt for r in corpus_counts(spark, sf001).collect()}
    assert resumed == exact and again == exact


def test_ingest_validation_reasons(spark, odd, tmp_path):
    dst = str(tmp_path / "ingest")
    clean = maintenance.corpus_ingest_validation_job(spark, odd, dst)
    reasons = {r.reason: r.rows for r in spark.read.parquet(f"{dst}/reasons").collect()}
    stored = spark.read.parquet(f"{odd}/corpus_lines.parquet").count()
    assert sum(reasons.values()) == stored
    assert reasons["clean"] == clean.count()
    assert set(reasons) <= {"clean", *maintenance.INGEST_REASONS}
    assert reasons.get("duplicate", 0) > 0


def test_merge_quarantines_malformed_lines(spark, sf001, tmp_path):
    dst = str(tmp_path / "merge")
    merged = maintenance.merge_run_outputs_job(spark, sf001, dst)
    assert merged.where("cnt <= 0").count() == 0
    quarantine = spark.read.parquet(f"{dst}/quarantine")
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "empty", "no_tab", "extra_field", "bad_word", "negative", "bad_count", "zero"}
