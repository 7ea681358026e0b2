"""Known figures of the documents table at every scale: totals, distinct words, buckets, shards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from wordtally.operators.counts import word_count
from wordtally.operators.layout import with_shard
from wordtally.operators.stats import bucket_stats, reduction_stats
from wordtally.plans import documents

# scale: (strip tokens, strip distinct, strip "the", split tokens, split distinct, split "the", lines)
FIGURES = {
    "sf0.001": (77_834, 19_456, 3_237, 81_395, 19_010, 3_237, 1_829),
    "sf0.01": (382_191, 55_980, 15_304, 401_751, 54_083, 15_304, 9_344),
    "sf0.1": (3_916_456, 218_897, 150_830, 4_109_073, 204_845, 150_839, 95_513),
}


@pytest.mark.parametrize("scale", sorted(FIGURES))
def test_document_totals(spark, scale):
    d = tables_dir(scale)
    st, su, sthe, pt, pu, pthe, lines = FIGURES[scale]
    for fn, tokens, unique, the in ((documents.strip_word_counts, st, su, sthe),
                                    (documents.split_word_counts, pt, pu, pthe)):
        counts = fn(spark, d)
        row = counts.agg(F.sum("cnt"), F.count(F.lit(1)), F.sum(F.when(F.col("word") == "the", F.col("cnt")))).first()
        assert tuple(row) == (tokens, unique, the)
    stats = documents.document_corpus_stats(spark, d).first()
    assert (stats.total_lines, stats.total_words, stats.unique_words) == (lines, st, su)


def test_sf001_layout_and_combiner_figures(spark, sf001):
    strip = documents.strip_word_counts(spark, sf001)
    split = documents.split_word_counts(spark, sf001)
    b = {r.bucket: (r.records, r.unique_words) for r in bucket_stats(strip).collect()}
    assert [b[k] for k in range(4)] == [(149_469, 21_796), (67_015, 9_108), (76_982, 12_284), (88_725, 12_792)]
    b = {r.bucket: (r.records, r.unique_words) for r in bucket_stats(split).collect()}
    assert [b[k] for k in range(4)] == [(153_688, 19_424), (77_999, 10_185), (79_727, 11_794), (90_337, 12_680)]
    shards = {r.shard: r["count"] for r in with_shard(strip, 4).groupBy("shard").count().collect()}
    assert [shards[k] for k in range(4)] == [14_249, 13_846, 14_026, 13_859]
    shards = {r.shard: r["count"] for r in with_shard(split, 4).groupBy("shard").count().collect()}
    assert [shards[k] for k in range(4)] == [13_808, 13_357, 13_537, 13_381]
    docs = documents.documents(spark, sf001, "source", "text")
    for mode, rows, saved, pct in (("strip", 146_850, 235_341, 61.58), ("split", 143_195, 258_556, 64.36)):
        r = reduction_stats(word_count(docs, mode=mode, by=["source"])).first()
        assert (r.output_records, r.reduced_records, r.reduction_pct) == (rows, saved, pct)
