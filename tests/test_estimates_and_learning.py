"""Estimates against exact answers, near-duplicate detection against brute force, learning quality."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from wordtally.plans import estimates, learning
from wordtally.plans.corpus import corpus_counts


@pytest.fixture(scope="module")
def exact_sf01(spark, sf01):
    return {r.word: r.cnt for r in corpus_counts(spark, sf01).collect()}


def test_distinct_estimate_within_five_percent(spark, sf01, exact_sf01):
    est = estimates.approx_distinct_words(spark, sf01).first().distinct_words
    assert abs(est - len(exact_sf01)) <= 0.05 * len(exact_sf01)


def test_heavy_hitters_bounds(spark, sf01, exact_sf01):
    total = sum(exact_sf01.values())
    got = {r.word: r.est_cnt for r in estimates.approx_heavy_hitters(spark, sf01).collect()}
    assert {w for w, c in exact_sf01.items() if c >= 0.001 * total} <= set(got)
    for w, est in got.items():
        assert exact_sf01.get(w, 0) >= 0.0005 * total
        assert abs(est - exact_sf01[w]) <= 0.0005 * total


def test_sample_is_repeatable_and_close_for_frequent_words(spark, sf01, exact_sf01):
    a = {r.word: r.est_cnt for r in estimates.sampled_word_count_estimate(spark, sf01).collect()}
    b = {r.word: r.est_cnt for r in estimates.sampled_word_count_estimate(spark, sf01).collect()}
    assert a == b and a
    assert all(c % 100 == 0 for c in a.values())
    for w, c in exact_sf01.items():
        if c >= 50_000:
            assert abs(a[w] - c) <= 0.1 * c


def test_quantiles_rank_error(spark, sf01, exact_sf01):
    values = sorted(exact_sf01.values())
    n = len(values)
    for r in estimates.approx_frequency_quantiles(spark, sf01).collect():
        lo = next(i for i, v in enumerate(values) if v >= r.value)
        hi = max(i for i, v in enumerate(values) if v <= r.value)
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 1 + 0.001 * n, (r.q, r.value)


def build_similar_corpus(spark, folder):
    """Made-up corpus tables: base texts, exact copies, near copies and unrelated files."""
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    bases = [rnd.sample(vocab, 60) for _ in range(6)]
    texts = {}
    fid = 100
    for b in bases:
        texts[fid] = list(b); fid += 1
        texts[fid] = list(b); fid += 1                        # exact copy
        near = list(b); near[0] = "zz" + near[0]
        texts[fid] = near; fid += 1                           # one word changed: J = 59/61
        far = list(b[:40]) + rnd.sample(vocab, 20)
        texts[fid] = far; fid += 1                            # about two thirds shared
    texts[fid] = ["tiny", "file"]                             # too few words to take part
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    files = [(f, f"/data/corpus/x/f{f}.txt", "x", f"f{f}.txt", 10, None, t0, None) for f in texts]
    spark.createDataFrame(files, "file_id long, path string, folder string, file_name string, byte_size long, "
                                 "codec string, modified_at timestamp, topic string").write.parquet(
        f"{folder}/corpus_files.parquet")
    lines = [(f, i * 10, i + 1, " ".join(ws[i * 10:(i + 1) * 10])) for f, ws in texts.items()
             for i in range((len(ws) + 9) // 10)]
    spark.createDataFrame(lines, "file_id long, byte_offset long, line_no long, text string").write.parquet(
        f"{folder}/corpus_lines.parquet")
    return {f: set(ws) for f, ws in texts.items()}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_more_text_is_counted_in_more_tasks_of_the_same_size(spark, tmp_path, monkeypatch):
    spark.range(40).selectExpr("id AS file_id", "concat('/', id) AS path", "'a' AS file_name", "timestamp '2026-01-01' AS modified_at").write.parquet(
        f"{tmp_path}/corpus_files.parquet")
    spark.range(4000).selectExpr("id % 40 AS file_id", "(id div 40) << 20 AS byte_offset", "id AS line_no", "'two words' AS text").write.parquet(
        f"{tmp_path}/corpus_lines.parquet")
    monkeypatch.setattr(learning, "TASK_TEXT", 1000)
    counts = learning._file_counts(spark, str(tmp_path))
    assert {(r.word, r.cnt) for r in counts.collect()} == {("two", 100), ("words", 100)} and counts.count() == 80
    assert ", 36), REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()


def test_naive_bayes_holdout_accuracy(spark, sf01, tmp_path):
    out = str(tmp_path / "nb")
    preds = learning.topic_classifier_naive_bayes(spark, sf01, out)
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.files > 0 and metrics.accuracy >= 0.8
    labels = {r.topic for r in spark.read.parquet(f"{out}/classes").collect()}
    assert len(labels) == 6 and {r.topic for r in preds.collect()} <= labels
    assert preds.count() == preds.select("file_id").distinct().count()


def test_kmeans_and_lda_cover_every_file(spark, sf001):
    clusters = learning.file_kmeans_clusters(spark, sf001)
    assert clusters.count() == clusters.select("file_id").distinct().count() > 0
    mixtures = learning.topic_model_lda(spark, sf001)
    per_file = mixtures.groupBy("file_id").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("w")).collect()
    assert per_file and all(r.k == 6 and abs(r.w - 1) < 1e-6 for r in per_file)
