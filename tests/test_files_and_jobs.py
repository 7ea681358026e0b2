"""Reading text folders, the three count jobs end to end, and the path guards."""

from __future__ import annotations

import glob
import gzip
import os
import re

import pytest

from wordtally.plans import jobs
from wordtally.sources.files import numbered_lines, read_counts
from wordtally.sources.text import read_lines


def write(path, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def lines_by_file(spark, folder):
    rows = read_lines(spark, folder).collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(os.path.basename(r.source), []).append(r.text)
    return out


def test_line_reading_rules(spark, tmp_path):
    # Made-up files: mixed line endings, a byte-order mark, hidden names, gzip and an empty file.
    d = str(tmp_path / "in")
    write(f"{d}/mixed.txt", b"a\r\nb\rc\n\nd")
    write(f"{d}/final.txt", b"a\n")
    write(f"{d}/bom.txt", b"\xef\xbb\xbfa\n")
    write(f"{d}/_hidden.txt", b"skip me\n")
    write(f"{d}/.dot.txt", b"skip me too\n")
    write(f"{d}/empty.txt", b"")
    with gzip.open(f"{d}/packed.txt.gz", "wb") as fh:
        fh.write(b"zipped line\n")
    got = lines_by_file(spark, d)
    assert set(got) == {"mixed.txt", "final.txt", "bom.txt", "packed.txt.gz"}
    assert sorted(got["mixed.txt"]) == sorted(["a", "b", "c", "", "d"])
    assert got["final.txt"] == ["a"] and got["bom.txt"] == ["a"] and got["packed.txt.gz"] == ["zipped line"]


def test_invalid_utf8_acts_like_punctuation(spark, tmp_path):
    from wordtally.operators.counts import tokens
    d = str(tmp_path / "in")
    # Deliberately invalid UTF-8, made up for the test.
    write(f"{d}/bad.txt", b"ab\xffcd\n")
    lines = read_lines(spark, d)
    assert [r.word for r in tokens(lines, mode="strip").collect()] == ["abcd"]
    assert [r.word for r in tokens(lines, mode="split").collect()] == ["ab", "cd"]


def test_source_path_is_decoded(spark, tmp_path):
    d = str(tmp_path / "in dir")
    write(f"{d}/a b+c.txt", b"x\n")
    assert read_lines(spark, d).first().source.endswith("/in dir/a b+c.txt")


# The golden mini corpus: two small files of made-up prose.
GOLDEN = {
    "a.txt": b"The quick brown fox; the lazy dog.\n\nDon't stop: state-of-the-art 3.14\n",
    "b.txt": b"THE fox, the FOX!\n--- !!!\ncaf\xc3\xa9 007 null zebra\n",
}
ALPHABET_FILES = [
    "007:1 314:1 brown:1 caf:1 dog:1 dont:1 fox:3",
    "lazy:1 null:1",
    "quick:1 stateoftheart:1 stop:1",
    "the:4 zebra:1",
]
SHARD_FILES = [
    "14:1 null:1 of:1 quick:1 state:1 the:5",
    "brown:1 lazy:1 zebra:1",
    "007:1 3:1 art:1 don:1 fox:3",
    "caf:1 dog:1 stop:1 t:1",
]


@pytest.fixture()
def golden(tmp_path):
    d = str(tmp_path / "golden")
    for name, data in GOLDEN.items():
        write(f"{d}/{name}", data)
    return d


def part_files(folder):
    """Lines of each part file, keyed by its part number, in file order."""
    out = {}
    for f in glob.glob(f"{folder}/part-*"):
        n = int(re.search(r"part-(\d+)", os.path.basename(f)).group(1))
        with open(f, encoding="utf-8") as fh:
            out[n] = fh.read().splitlines()
    return out


def as_text(lines):
    return " ".join(line.replace("\t", ":") for line in lines)


def report(folder):
    (f,) = glob.glob(f"{folder}/part-*")
    with open(f, encoding="utf-8") as fh:
        return [line.split("\t") for line in fh.read().splitlines()]


def test_basic_job_golden(spark, golden, tmp_path):
    dst = str(tmp_path / "out")
    figures = jobs.run_basic(spark, golden, dst).first()
    assert (figures.input_files, figures.total_lines, figures.total_words, figures.unique_words) == (2, 6, 19, 14)
    parts = part_files(dst)
    assert len(parts) == 1
    assert as_text(parts[0]) == " ".join(ALPHABET_FILES)
    metrics = report(f"{dst}/_statistics")
    assert [m for m, _ in metrics] == ["input_files", "processing_time", "total_words", "unique_words", "total_lines"]
    assert dict(metrics)["total_words"] == "19" and dict(metrics)["total_lines"] == "6"
    # Readers of the counts folder do not see the report; 007 and null stay words.
    back = {r.word: r.cnt for r in read_counts(spark, dst).collect()}
    assert len(back) == 14 and back["007"] == 1 and back["null"] == 1


def test_alphabet_job_golden(spark, golden, tmp_path):
    dst = str(tmp_path / "out")
    f = jobs.run_alphabet(spark, golden, dst).first()
    assert [f.partition_0_records, f.partition_1_records, f.partition_2_records, f.partition_3_records] == [9, 2, 3, 5]
    assert (f.total_words, f.unique_words, f.combiner_input_records, f.combiner_output_records) == (19, 14, 19, 16)
    parts = part_files(dst)
    assert [as_text(parts[k]) for k in range(4)] == ALPHABET_FILES
    assert [m for m, _ in report(f"{dst}/_statistics")][-1] == "processing_time"


def test_sharded_job_golden(spark, golden, tmp_path):
    dst = str(tmp_path / "out")
    f = jobs.run_sharded(spark, golden, dst).first()
    assert (f.input_records, f.output_records, f.total_lines_processed) == (24, 18, 6)
    assert (f.combiner_output_records, f.combiner_reduction_ratio) == (20, 16.67)
    parts = part_files(dst)
    assert [as_text(parts[k]) for k in range(4)] == SHARD_FILES
    metrics = dict(report(f"{dst}/_performance-report"))
    assert len(metrics) == 12 and metrics["combiner_reduction_ratio"] == "16.67%"
    assert metrics["combiner_enabled"] == "true"
    preview = jobs.shard_file_preview(spark, dst, 0, 20).collect()
    assert [r.word for r in preview] == ["14", "null", "of", "quick", "state", "the"]


def test_empty_input(spark, tmp_path):
    src = str(tmp_path / "in")
    write(f"{src}/empty.txt", b"")
    f = jobs.run_sharded(spark, src, str(tmp_path / "o1")).first()
    assert (f.input_records, f.total_lines_processed, f.combiner_reduction_ratio) == (0, 0, None)
    a = jobs.run_alphabet(spark, src, str(tmp_path / "o2")).first()
    assert [a.partition_0_records, a.partition_1_records, a.partition_2_records, a.partition_3_records] == [0, 0, 0, 0]
    b = jobs.run_basic(spark, src, str(tmp_path / "o3")).first()
    assert (b.input_files, b.total_lines, b.total_words, b.unique_words) == (0, 0, 0, 0)


def test_missing_input_leaves_output(spark, tmp_path):
    dst = str(tmp_path / "out")
    write(f"{dst}/keep.txt", b"old\n")
    with pytest.raises(FileNotFoundError):
        jobs.run_basic(spark, str(tmp_path / "nope"), dst)
    assert os.path.exists(f"{dst}/keep.txt")


@pytest.mark.parametrize("where", ["same", "inside", "containing"])
def test_overlapping_output_is_refused(spark, golden, where):
    dst = {"same": golden, "inside": f"{golden}/out", "containing": os.path.dirname(golden)}[where]
    with pytest.raises(ValueError):
        jobs.run_basic(spark, golden, dst)
    assert sorted(os.listdir(golden)) == ["a.txt", "b.txt"]


def test_existing_output_is_replaced(spark, golden, tmp_path):
    dst = str(tmp_path / "out")
    write(f"{dst}/part-99999-old.txt", b"stale\t1\n")
    jobs.run_basic(spark, golden, dst)
    assert "stale" not in " ".join(as_text(v) for v in part_files(dst).values())


def test_numbered_lines_follow_file_order(spark, tmp_path):
    d = str(tmp_path / "in")
    write(f"{d}/n.txt", "".join(f"line{i:05d}\n" for i in range(3000)).encode())
    rows = numbered_lines(spark, d).collect()
    assert sorted((r.position, r.line) for r in rows) == [(i + 1, f"line{i:05d}") for i in range(3000)]
