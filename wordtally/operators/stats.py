"""Corpus, bucket, shard and combiner statistics.

Every statistic is an ordinary aggregate over a token or count table, so it
is computed with partial (map-side) aggregation; one-row results always come
back as one row, with zeros for an empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.layout import ALPHABET_BUCKETS, alphabet_bucket, word_hash
from wordtally.functions.text import words


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def count_totals(counts: DataFrame) -> DataFrame:
    """One row: ``total_words`` (sum of cnt) and ``unique_words`` (rows) of a count table."""
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0).cast("long")).alias("total_words"),
        F.count(F.lit(1)).alias("unique_words"),
    )


def corpus_stats(rows: DataFrame, mode: str = "strip", source_col: str = "source", text_col: str = "text",
                 line_count: F.Column | None = None) -> DataFrame:
    """Global totals of a text table in one pass over the text.

    ``input_files`` = distinct non-null sources with a line, ``total_lines``,
    ``total_words`` = tokens, ``unique_words`` = distinct tokens.  Each row
    holds ``line_count`` lines (1 for a line table).

    Each row is exploded into its tokens plus one marker row (null word)
    carrying its source and line count; a single aggregation keyed by
    (marker source, word) then yields the vocabulary and the per-source line
    totals together, and one final aggregation reads off the four figures.
    """
    lines = F.lit(1) if line_count is None else line_count
    toks = F.coalesce(words(text_col, mode), F.array().cast("array<string>"))
    # Line counts and token arrays are computed per row before the explode, so
    # neither is re-evaluated for every token.
    per_row = rows.select(F.col(source_col).alias("source"), lines.alias("n"), toks.alias("toks"))
    exploded = per_row.select(
        "source", "n", F.explode(F.array_prepend("toks", F.lit(None).cast("string"))).alias("word"))
    marker = F.col("word").isNull()
    grouped = exploded.groupBy(F.when(marker, F.col("source")).alias("source"), "word").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.when(marker, F.col("n"))).alias("lines"))
    zero = F.lit(0).cast("long")
    return grouped.agg(
        F.count_distinct(F.when(marker & (F.col("lines") > 0), F.col("source"))).alias("input_files"),
        F.coalesce(F.sum("lines"), zero).cast("long").alias("total_lines"),
        F.coalesce(F.sum(F.when(~marker, F.col("cnt"))), zero).alias("total_words"),
        F.count("word").alias("unique_words"),
    )


def with_bucket(counts: DataFrame) -> DataFrame:
    """Adds ``bucket``: the alphabet bucket of ``word``."""
    return counts.withColumn("bucket", alphabet_bucket("word"))


def bucket_stats(counts: DataFrame) -> DataFrame:
    """Per alphabet bucket 0-3: ``records`` (token occurrences) and ``unique_words``.

    Always four rows; an empty bucket has zeros.
    """
    spark = counts.sparkSession
    per_bucket = with_bucket(counts).groupBy("bucket").agg(
        F.sum("cnt").alias("records"), F.count(F.lit(1)).alias("unique_words")
    )
    all_buckets = spark.range(ALPHABET_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(per_bucket, "bucket", "left").select(
        "bucket", _zero("records").alias("records"), _zero("unique_words").alias("unique_words")
    )


def reduction_stats(partials: DataFrame) -> DataFrame:
    """How many rows per-group partial counts save compared with raw token rows.

    ``input_records`` = tokens, ``output_records`` = partial rows,
    ``reduced_records`` = the difference, ``reduction_pct`` = that share in
    percent, rounded half away from zero to two decimals, null with no tokens.
    """
    agg = partials.agg(
        F.coalesce(F.sum("cnt"), F.lit(0).cast("long")).alias("input_records"),
        F.count(F.lit(1)).alias("output_records"),
    )
    return agg.select(
        "input_records", "output_records",
        (F.col("input_records") - F.col("output_records")).alias("reduced_records"),
        reduction_pct("input_records", "output_records").alias("reduction_pct"),
    )


def reduction_pct(input_records: str, output_records: str) -> F.Column:
    ratio = F.try_divide(F.col(output_records).cast("double"), F.nullif(F.col(input_records), F.lit(0)))
    return F.round((F.lit(1.0) - ratio) * F.lit(100.0), 2)


def shard_balance(counts: DataFrame, ns: Sequence[int] = (2, 4, 8, 16, 32, 64)) -> DataFrame:
    """Per shard count ``n`` and shard: ``unique_words`` and ``records``.

    The word hash is computed once per word; each word then yields one row per
    ``n``.  Empty shards appear with zeros.
    """
    spark = counts.sparkSession
    n_values = F.array(*[F.lit(int(n)) for n in ns])
    per_shard = (
        counts.select("cnt", word_hash("word").alias("h"))
        .select("cnt", "h", F.explode(n_values).alias("n"))
        .select("n", (F.col("h") % F.col("n")).cast("int").alias("shard"), "cnt")
        .groupBy("n", "shard")
        .agg(F.count(F.lit(1)).alias("unique_words"), F.sum("cnt").alias("records"))
    )
    grid = spark.range(1).select(F.explode(n_values).alias("n")).select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("shard")
    )
    return grid.join(per_shard, ["n", "shard"], "left").select(
        "n", "shard", _zero("unique_words").alias("unique_words"), _zero("records").alias("records")
    )
