"""Positional postings: where each word stands in each line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import strip_words


def line_postings(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``(word, *keep, positions)``: per line and distinct strip token, its places in the line, counted from 1.

    A line's tokens are sorted with their places and cut where the word
    changes, all within the row, so no token crosses the network.
    """
    # sort_array compares natively; array_sort would call a comparison function for every two tokens.
    tokens = F.sort_array(F.transform(strip_words("text"), lambda w, i: F.struct(w.alias("word"), (i + 1).alias("place"))))
    placed = lines.select(*keep, tokens.alias("tokens"))
    new = F.transform("tokens", lambda t, i: F.when(
        (i == 0) | (F.get("tokens", i - 1)["word"] != t["word"]), i))
    starts = placed.select(*keep, "tokens", F.array_compact(new).alias("starts"))

    def entry(start, k):
        end = F.coalesce(F.get("starts", k + 1), F.size("tokens"))
        return F.struct(F.get("tokens", start)["word"].alias("word"), F.transform(
            F.slice("tokens", start + 1, end - start), lambda t: t["place"]).alias("positions"))

    return starts.select(*keep, F.explode(F.transform("starts", entry)).alias("entry")).select(
        "entry.word", *keep, "entry.positions")
