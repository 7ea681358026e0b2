"""Placing counted words into output files: alphabet buckets, hash shards, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.layout import alphabet_bucket, hash_shard


def with_bucket(counts: DataFrame) -> DataFrame:
    """``(word, cnt, bucket)``: each word labelled with its alphabet bucket."""
    return counts.select("word", "cnt", alphabet_bucket("word").alias("bucket"))


def with_shard(counts: DataFrame, n: int = 4) -> DataFrame:
    """``(word, cnt, shard)``: each word labelled with its hash shard of ``n``."""
    return counts.select("word", "cnt", hash_shard("word", n).alias("shard"))


def shard_preview(sharded: DataFrame, shard: int = 0, limit: int = 20) -> DataFrame:
    """The first ``limit`` words of one shard in ascending byte order, with counts.

    A top-k by word: each partition keeps its own first ``limit`` rows before
    the single merge, so the preview never sorts the whole shard.  Preview
    stored or persisted counts; over raw text Catalyst would push the shard
    filter below the aggregate and hash every token.
    """
    return sharded.where(F.col("shard") == shard).orderBy("word").limit(limit).select("word", "cnt")
