"""Web archives, language identification and the quality classifier.  All pages and texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from wordtally.llm import language_id, quality_model, warc
from wordtally.session import scratch_path

PAGES = "page_id long, url string, html string, digest string, first long"


def archive(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(3)
    raw, clean = scratch_path(spark, "test-archives"), scratch_path(spark, "test-records")
    warc.write_archives(df, raw)
    return raw, warc.normalise(spark, raw, clean)


def test_archived_pages_read_back_record_by_record(spark):
    shared, odd = "é" * 60, "a\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n\n\n\r"  # looks like the format itself
    rows = [(5, "u", shared), (3, "u\r\nX: y", shared), (9, None, shared), (1, "u", "short"), (2, "u", "short"), (4, "u", None),
            (6, "u", ""), (7, "u", odd), (None, "u", "no id"), (8, "u", "x\n" * 200_000), (3, "u", shared)]
    raw, index = archive(spark, rows)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_records(index).collect())
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    want = []
    for i, _, html in rows:
        data, again = (html or "").encode(), html == shared and i != 3
        want.append((name(i), "revisit" if again else "response", name(3) if again else None, len(data), hashlib.sha256(data).hexdigest()))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
    for archive_path, in index.select("archive").distinct().collect():
        with open(archive_path.removeprefix("file:"), "rb") as f:
            whole = f.read()
        members = sorted((r.offset, r.length) for r in index.where(index.archive == archive_path).collect())
        assert sum(n for _, n in members) == len(whole)
        assert b"".join(gzip.decompress(whole[o:o + n]) for o, n in members) == gzip.decompress(whole)


def test_no_pages_no_records(spark):
    assert warc.read_records(archive(spark, [])[1]).count() == 0


def test_cut_archives_are_an_error():
    with pytest.raises(ValueError):
        list(warc.split_records(iter([b"WARC/1.0\r\nContent-Length: 50\r\n\r\nabc"])))


# --- models -----------------------------------------------------------------------------------------

def prose(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["ción", "ñ", "que", "lo"]}
    make = lambda n: [(i, prose(rng, parts[lang], rng.randint(4, 90)), lang, "x") for i in range(n) for lang in parts]
    schema = "doc_id long, text string, lang string, score string"
    segments, langs = language_id.labelled_segments(spark.createDataFrame(make(60), schema))
    net = language_id.train(segments, langs, steps=150)
    held = make(30) + [(-1, None, "und", ""), (-2, "", "und", ""), (-3, "123 !!", "und", ""), (-4, "ka lo mi tu " * 20_000, "aa", "")]
    got = language_id.with_language(spark.createDataFrame(held, schema), net).collect()
    assert len(got) == len(held) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang_pred == r.row.lang for r in got]) > 0.95
    assert all(r.lang_pred == r.row.lang for r in got if r.row.doc_id < 0)
    assert {r.lang_pred for r in language_id.with_language(spark.createDataFrame(held, schema), None).collect()} == {"und"}


def test_rare_languages_are_sampled_beside_common_ones(spark):
    rows = [(f"common {i}", "aa") for i in range(3000)] + [("common copy", "aa")] * 3000 + [(f"rare {i}", "bb") for i in range(3)]
    rows += [("no label", None), (None, "cc"), ("12", "dd")]
    segments, langs = language_id.labelled_segments(spark.createDataFrame(rows, "text string, lang string"), most=20)
    assert Counter(langs) == {"aa": 20 * language_id.SAMPLE_SEGMENTS, "bb": 3 * language_id.SAMPLE_SEGMENTS}
    assert len(set(segments)) == 23
    _, langs = language_id.labelled_segments(spark.createDataFrame(rows, "text string, lang string"), total=10)
    assert Counter(langs) == {"aa": 5 * language_id.SAMPLE_SEGMENTS, "bb": 3 * language_id.SAMPLE_SEGMENTS}


def test_context_sums_of_all_tasks_are_added_up(spark):
    docs = spark.range(0, 40, 1, 40).selectExpr("concat('w', id % 7, ' common v', id % 11, ' common') as text")  # one text in each task
    sums = sum(quality_model.context_sums(quality_model.buckets(r.text)) for r in docs.collect())
    assert np.allclose(quality_model.fit_vectors(docs), quality_model.word_vectors(sums), atol=1e-6)


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = language_id.Network(["a", "b"], *[rng.normal(0, 0.5, s) for s in ((2, 9, 256), (2, 9, 3), (2, 2, 3), (2, 1))])
    data, labels = rng.integers(0, 9, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    for weight, gradient in zip(net.weights, language_id._gradients(net, data, labels)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weight[at] += step
            losses.append(language_id._gradients(net, data, labels)[0])
        weight[at] += 1e-5
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(2)
    good = lambda: prose(rng, ["the", "of", "re", "ing"], 60)
    bad = lambda: " ".join(w + "###" for w in good().split()) if rng.random() < 0.5 else f"{rng.random()} " * 50
    rows = [(i, good() if i % 2 else bad(), "x") for i in range(400)] + [(900, None, "x"), (901, "", "x"), (902, "a " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, label int")
    got = {r.row.doc_id: r.score for r in quality_model.scored(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)]) > 0.95
    assert {r.score for r in quality_model.scored(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.scored(docs.limit(0), labels).count() == 0


def test_quality_is_learned_with_a_large_vocabulary(spark):
    rng = random.Random(4)
    names = ["".join(p) for p in product("bcdfghjklm", "aeiou", "npqrstvwxz", "aeiou", "bcdfghjklm", "aei")][:60_000]
    rng.shuffle(names)
    half = {1: names[::2], 0: names[1::2]}  # good and bad words; the texts without label show which go together
    teach = [" ".join(f"{('beta', 'alpha')[k]} {('beta', 'alpha')[k]} {w}" for w in own[i:i + 100])
             for k, own in half.items() for i in range(0, len(own), 100)]
    rows = [(i, " ".join(rng.choices(half[i % 2], k=10))) for i in range(3000)] + [(10_000 + i, t) for i, t in enumerate(teach)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)], "doc_id long, label int")
    got = {r.row.doc_id: r.score for r in quality_model.scored(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(2000, 3000)]) > 0.93


def test_copies_are_sampled_like_other_rows(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "train", lambda x, y: x[:, 0])
    for copied in (-1.0, -2.0, -3.0):
        pack = lambda value: np.full(quality_model.FEATURES, value, np.float32).tobytes()
        rows = [(i, pack(i if i % 3 else copied), 1) for i in range(3000)]
        sample = quality_model.fit_classifier(spark.createDataFrame(rows, "doc_id long, features binary, label int"), most=600)
        assert len(sample) > 500 and 0.25 < np.mean(sample == copied) < 0.42
