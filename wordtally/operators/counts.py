"""Token tables and exact word counts.

The plan of a count is ``scan -> generate(explode tokens) -> partial
aggregate -> exchange(word) -> final aggregate``: tokens never cross the
network, only per-partition partial counts do, so a hot word such as ``the``
costs one row per map partition rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import words


def tokens(df: DataFrame, text_col: str = "text", mode: str = "strip", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``.

    Null text gives no rows.
    """
    return df.select(*keep, F.explode(words(text_col, mode)).alias("word"))


def positioned_tokens(df: DataFrame, text_col: str = "text", mode: str = "strip",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`tokens`, plus ``pos``, the 0-based position of the token in its text."""
    return df.select(*keep, F.posexplode(words(text_col, mode)).alias("pos", "word"))


def word_count(df: DataFrame, text_col: str = "text", mode: str = "strip", by: Sequence[str] = ()) -> DataFrame:
    """Exact frequency of each token, optionally within groups ``by``.

    Returns ``(*by, word, cnt)`` with 64-bit counts; null group values form
    groups of their own.
    """
    return count_tokens(tokens(df, text_col, mode, keep=by), by)


def count_tokens(token_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, cnt)`` from a token table."""
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum already-counted ``(..., word, cnt)`` rows into totals per word (and ``by``).

    Returns ``(*by, word, cnt, parts)``, where ``parts`` is the number of
    partial rows merged.  Summing is associative, so the result is the same for
    any grouping, order or partitioning of the partial rows.
    """
    return partials.groupBy(*by, "word").agg(
        F.sum(F.col("cnt").cast("long")).alias("cnt"), F.count(F.lit(1)).alias("parts")
    )


def counts_with_groups(df: DataFrame, group: str, distinct_of: str, text_col: str = "text",
                       mode: str = "strip", by: Sequence[str] = ()) -> DataFrame:
    """Per ``(*by, word)``: ``cnt`` occurrences and the number of distinct ``distinct_of`` values.

    Counted in two aggregation steps (first per ``(*by, distinct_of, word)``,
    then per ``(*by, word)``), both with map-side partial aggregation, instead
    of a distinct aggregate that would carry every token through the shuffle.
    """
    per_member = word_count(df, text_col, mode, by=[*by, distinct_of])
    return per_member.groupBy(*by, "word").agg(
        F.sum("cnt").alias("cnt"), F.count(F.col(distinct_of)).alias(group)
    )
