"""Stored tables, groups and sketches on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from wordtally.operators import run_inputs, runs, sketches
from wordtally.operators.components import connected_components
from wordtally.operators.corpus_checks import duplicate_lines
from wordtally.operators.phrases import phrase_matches
from wordtally.operators.postings import line_postings
from wordtally.operators.spelling import spelling_corrections
from wordtally.plans import maintenance, search, vocabulary
from wordtally.sources import files as sinks
from wordtally.sources.text import read_lines


def corpus(spark, rows):
    """``rows`` of (file_id, path, day of January, text)."""
    files = spark.createDataFrame([(i, p, p, dt.datetime(2026, 1, day)) for i, p, day, _ in rows],
                                  "file_id long, path string, file_name string, modified_at timestamp")
    lines = spark.createDataFrame([(i, 0, 1, t) for i, _, _, t in rows if t], "file_id long, byte_offset long, line_no long, text string")
    return files, lines


def test_a_file_that_lands_in_a_processed_period_is_counted(spark, tmp_path):
    early, late = (1, "a", 5, "one"), (2, "b", 20, "two")
    maintenance.incremental_word_counts(spark, *corpus(spark, [early]), str(tmp_path), "month")
    for _ in range(2):
        got = maintenance.incremental_word_counts(spark, *corpus(spark, [early, late]), str(tmp_path), "month")
        assert {tuple(r) for r in got.collect()} == {("one", 1), ("two", 1)}


def test_phrases_match_within_lines_only(spark, tmp_path):
    lines = [("a", 0, "To be, or not to be"), ("a", 20, "to"), ("a", 23, "be the the the"), ("b", 0, "be to BE"), ("c", 0, "or")]
    index = line_postings(spark.createDataFrame(lines, "path string, byte_offset long, text string"), ["path", "byte_offset"])
    got = {(r.phrase, r.path): r.matches for r in phrase_matches(index, ["to be", "the the", "Be", "?!", "or not to be", "to be"]).collect()}
    assert got == {("to be", "a"): 2, ("to be", "b"): 1, ("the the", "a"): 2, ("Be", "a"): 3, ("Be", "b"): 2, ("or not to be", "a"): 1}


def test_spans_are_estimated_from_daily_summaries(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=n)
    body = lambda first, last: " ".join(f"w{i}" for i in range(first, last))
    messages = [(day(0), body(0, 4000)), (day(0), None), (day(1), body(2000, 6000)), (day(30), "w1 W1 w2"), (day(40), "?"), (day(95), body(0, 50))]
    rows = spark.createDataFrame(messages, "event_time timestamp, body string")
    for part in (rows, rows.limit(3)):  # some messages are added twice
        vocabulary.add_messages(spark, part, str(tmp_path))
    got = {r.day: tuple(r)[1:] for r in vocabulary.vocabulary_of_spans(spark, str(tmp_path)).collect()}
    want = {0: (4000,) * 4, 1: (4000, 6000, 6000, 6000), 30: (2, 2, 2, 6000), 95: (50, 50, 50, 50)}
    assert set(got) == {day(n).date() for n in want}
    for n, sizes in want.items():
        assert all(abs(a - b) <= max(0.05 * b, 3 * (b < 60)) for a, b in zip(got[day(n).date()], sizes)), (n, got[day(n).date()])


def test_runs_are_audited_against_what_lay_in_their_folder(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    runs = spark.createDataFrame([(1, "OK", "/data/corpus/x", at(10)), (2, "FAILED", "/data/corpus/x/y", at(1)), (3, "OK", "/data/corpus", at(10))],
                                 "run_id long, status string, input_path string, started_at timestamp")
    files = spark.createDataFrame([
        (1, "/data/corpus/x/a", "a", 5, at(1)), (2, "/data/corpus/x/a", "a", 6, at(9)), (3, "/data/corpus/x/a", "a", 7, at(11)),
        (4, "/data/corpus/x/y/b", "b", 1, at(2)), (5, "/data/corpus/x/_c", "_c", 1, at(2)), (6, "/data/corpus/xy/d", "d", 1, at(2)),
        (7, "/data/corpus/x/e", "e", 1, at(2)), (8, "/data/corpus/x/f", "f", 1, at(2))],
        "file_id long, path string, file_name string, byte_size long, modified_at timestamp")
    read = spark.createDataFrame([(1, "/data/corpus/x/a", 5, at(1)), (1, "/data/corpus/x/a", 5, at(1)), (1, "/data/corpus/x/_c", 1, at(2)),
                                  (1, "/data/corpus/x/e", 9, at(2)), (1, "/data/corpus/x/f", 1, at(2)), (3, "/data/corpus/x/a", 5, at(1))],
                                 "run_id long, path string, byte_size long, modified_at timestamp")
    got = sorted(tuple(r) for r in run_inputs.input_audit(runs, read, files, "/data/corpus").collect())
    assert got == [(1, "/data/corpus/x/_c", "OK", None, "unknown"), (1, "/data/corpus/x/a", "OK", 2, "outdated"),
                   (1, "/data/corpus/x/e", "OK", 7, "changed"), (1, "/data/corpus/x/f", "OK", 8, "current"),
                   (1, "/data/corpus/x/y/b", "OK", 4, "unread")]


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_word_over_the_share_is_returned(spark):
    words = spark.range(0, 60_000).selectExpr("concat('w', id % 6000) AS word")
    assert sketches.heavy_hitters(words, 1 / 7000).count() == 6000
    with pytest.raises(ValueError):
        sketches.heavy_hitters(words, 1e-9)


def test_hidden_names_are_skipped_and_counts_sort_in_one_task(spark, tmp_path):
    for name in ("_k=v.txt", "a.txt", ".b.txt", "_c"):
        (tmp_path / name).write_text(name)
    assert [r.text for r in read_lines(spark, str(tmp_path)).collect()] == ["a.txt"]
    out = tmp_path / "out"
    sinks.write_counts(spark.range(5000).selectExpr("cast(id AS string) AS word", "id AS cnt").repartition(7), str(out))
    part, = out.glob("part-*")
    words = [line.split("\t")[0] for line in part.read_text().splitlines()]
    assert words == sorted(map(str, range(5000)))


def test_white_space_lines_are_no_duplicates_and_cut_reports_have_a_row(spark):
    lines = spark.createDataFrame([(i, t) for i in range(2) for t in ("\u00a0 ", "\u3000", "x")], "file_id long, text string")
    assert [r.text for r in duplicate_lines(lines).collect()] == ["x"]
    report = spark.createDataFrame([(1, "statistics.txt", 1, "total_wo")], "run_id long, report_name string, line_no long, line string")
    assert [r.run_id for r in runs.typed_reports(spark.createDataFrame([(1, "basic")], "run_id long, job string"), report).collect()] == [1]


def test_a_new_search_index_replaces_the_old_one(spark, tmp_path):
    listing = ("file_id long, path string, folder string, file_name string, byte_size long, codec string, "
               "modified_at timestamp, topic string")
    for version, text in enumerate(["old words", "To be, or not TO be"]):
        tables = str(tmp_path / f"tables{version}")
        spark.createDataFrame([(1, "/data/a.txt", "data", "a.txt", 9, None, dt.datetime(2026, 1, 1), None)], listing).write.parquet(
            f"{tables}/corpus_files.parquet")
        spark.createDataFrame([(1, 0, 1, text), (1, 40, 2, " ... ")], "file_id long, byte_offset long, line_no long, text string").write.parquet(
            f"{tables}/corpus_lines.parquet")
        index = maintenance.inverted_index_job(spark, tables, str(tmp_path / "index"))
    assert {r.word: r.positions for r in index.collect()} == {"to": [1, 5], "be": [2, 6], "or": [3], "not": [4]}


def test_a_search_index_is_made_from_one_pass_over_the_text(spark, tmp_path, monkeypatch):
    files, lines = corpus(spark, [(i, f"/data/{i}.txt", 1, f"some words of file {i}") for i in range(20)])
    files.write.parquet(f"{tmp_path}/corpus_files.parquet")
    lines.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    (tmp_path / "passes").mkdir()

    def noted(lines, keep):
        def note(batches):
            for rows in batches:
                (tmp_path / "passes" / uuid.uuid4().hex).write_text(str(len(rows)))
                yield rows

        found = line_postings(lines, keep)
        return found.mapInPandas(note, found.schema)

    monkeypatch.setattr(maintenance, "line_postings", noted)
    assert maintenance.inverted_index_job(spark, str(tmp_path), f"{tmp_path}/index").count() == 100
    assert sum(int(f.read_text()) for f in (tmp_path / "passes").iterdir()) == 100


def test_the_matches_of_a_phrase_are_found_once(spark, tmp_path, monkeypatch):
    files, lines = corpus(spark, [(i, f"/data/{i}.txt", 1, f"some words of file {i}") for i in range(20)])
    files.write.parquet(f"{tmp_path}/corpus_files.parquet")
    lines.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    (tmp_path / "passes").mkdir()

    def noted(index, phrases):
        def note(batches):
            for rows in batches:
                (tmp_path / "passes" / uuid.uuid4().hex).write_text(str(len(rows)))
                yield rows

        found = phrase_matches(index, phrases)
        return found.mapInPandas(note, found.schema)

    monkeypatch.setattr(search, "phrase_matches", noted)
    assert search.phrase_search_job(spark, str(tmp_path), ["words of", "file 7"]).count() == 21
    assert sum(int(f.read_text()) for f in (tmp_path / "passes").iterdir()) == 21


def test_corrections_are_one_edit_away_and_much_more_frequent(spark):
    counts = {"letter": 100, "leter": 10, "lettre": 9, "lettter": 1, "lebter": 2, "lettxx": 1, "etterl": 1, "better": 11,
              "le7ter": 1, "abc": 90, "abd": 1, "a" * 5000: 20, "a" * 4999 + "b": 1}
    got = {r.word: r.suggestion for r in spelling_corrections(
        spark.createDataFrame(list(counts.items()), "word string, cnt long")).collect()}
    assert got == {"leter": "letter", "lettre": "letter", "lettter": "letter", "lebter": "letter",
                   "a" * 4999 + "b": "a" * 5000}
