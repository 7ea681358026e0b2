"""Word history and file packing, on small corpora made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from wordtally.plans import compaction, history


def corpus(spark, rows):
    """``rows`` of (file_id, path, day of January, lines)."""
    files = spark.createDataFrame([(i, p, p, dt.datetime(2026, 1, day, 12)) for i, p, day, _ in rows],
                                  "file_id long, path string, file_name string, modified_at timestamp")
    lines = [(i, 10 * k, k + 1, t) for i, _, _, texts in rows for k, t in enumerate(texts)]
    return files, spark.createDataFrame(lines, "file_id long, byte_offset long, line_no long, text string")


def recounted(rows, day):
    newest = {}
    for i, path, at, texts in sorted(rows, key=lambda r: (r[2], r[0])):
        if at <= day and not path.startswith("_"):
            newest[path] = texts
    return Counter(w for texts in newest.values() for t in texts for w in t.split())


@pytest.mark.parametrize("order", ["by day", "late files", "all at once"])
def test_history_gives_the_counts_of_every_day(spark, tmp_path, monkeypatch, order):
    rng = random.Random(order)
    rows = [(i, rng.choice(["a", "b", "c", "_hidden"]), rng.randint(1, 9), [" ".join(rng.choices("tuvwxyz", k=rng.randint(0, 5)))])
            for i in range(24)]
    rng.shuffle(rows)
    if order == "by day":
        rows.sort(key=lambda r: r[2])
    counted, count = [], history.file_word_counts
    monkeypatch.setattr(history, "file_word_counts", lambda lines, versions, keep: counted.extend(
        r.file_id for r in versions.collect()) or count(lines, versions, keep))
    for size in (24,) if order == "all at once" else (8, 16, 16, 24):  # nothing is new the third time
        history.add_files(spark, *corpus(spark, rows[:size]), str(tmp_path))
    assert len(counted) == len(set(counted))  # no file is counted twice
    for day in range(1, 11):
        got = {r.word: r.cnt for r in history.counts_as_of(spark, str(tmp_path), f"2026-01-{day:02d}").collect()}
        assert got == recounted(rows, day), day
    rows_of = history.word_history(spark, str(tmp_path)).orderBy("word", "valid_from").collect()
    for a, b in zip(rows_of, rows_of[1:]):
        assert a.valid_to == b.valid_from and a.cnt != b.cnt if a.word == b.word else a.valid_to is None


def test_history_of_no_files_is_empty(spark, tmp_path):
    history.add_files(spark, *(t.limit(0) for t in corpus(spark, [(1, "a", 1, ["x"])])), str(tmp_path))
    assert history.word_history(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("seed,largest", [(1, 30), (2, 250), (3, 600), (4, 3000), (5, 5000)])
def test_packs_are_full_and_hold_every_line_once(spark, tmp_path, seed, largest):
    most, rng = 1000, random.Random(seed)
    rows = []
    for i in range(60):
        left, texts = rng.randint(1, largest), []
        while left > 0:
            texts.append("é" * (rng.randint(0, min(left, 240)) // 2) + "\r")
            left -= len(texts[-1].encode()) + 1
        rows.append((i, f"f{i}", 1, texts))
    files, lines = corpus(spark, rows)
    stored = compaction.compact_files(spark, files, lines.unionByName(lines.limit(50)), str(tmp_path), most).collect()
    assert sorted((r.path, r.byte_offset, r.text) for r in stored) == sorted(
        (path, 10 * k, t) for _, path, _, texts in rows for k, t in enumerate(texts))
    size, of_file, total = Counter(), {}, Counter()
    for r in stored:
        size[r.pack] += len(r.text.encode()) + 1
        total[r.path] += len(r.text.encode()) + 1
        of_file.setdefault(r.path, set()).add(r.pack)
    assert max(size.values()) <= most and sum(n < most / 2 for n in size.values()) <= 1
    assert all(len(packs) == 1 or total[path] > most for path, packs in of_file.items())


def test_packs_are_one_file_each_and_replace_earlier_ones(spark, tmp_path):
    for rows in ([(i, f"f{i}", 1, ["x" * 300]) for i in range(20)], [(9, "g", 1, ["", "y"]), (8, "_g", 1, ["z"])], []):
        files, lines = corpus(spark, rows or [(1, "a", 1, ["x"])])
        got = compaction.compact_files(spark, files, lines if rows else lines.limit(0), str(tmp_path), 1300)
        assert len(got.inputFiles()) == got.select("pack").distinct().count()
        assert {r.path for r in got.collect()} == {p for _, p, _, _ in rows if p[0] != "_"}
