"""Phrase search over a positional index (see :mod:`wordtally.operators.postings`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import strip_words
from wordtally.operators.ranking import global_rank

# How soon further matches stop counting, and how much a file's length matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def phrase_matches(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, path, matches)``: how often the tokens of each phrase follow one another within a line of a file.

    Reads only the index entries of the phrases' words.  Each entry moves its
    positions back by the word's place in the phrase; a match starts where the
    entries of all places agree.  Phrases without tokens match nothing.
    """
    asked = index.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    tokens = strip_words("phrase")
    places = asked.select("phrase", F.size(tokens).alias("length"), F.posexplode(tokens).alias("place", "word"))
    searched = [r.word for r in places.select("word").distinct().collect()]  # the words of the phrases asked for
    starts = index.where(F.col("word").isin(searched)).join(F.broadcast(places), "word").select(
        "phrase", "length", "path", "byte_offset", F.transform("positions", lambda p: p - F.col("place")).alias("starts"))
    whole = F.filter("starts", lambda s: s > 0)
    line = starts.where(F.size(whole) > 0).groupBy("phrase", "length", "path", "byte_offset").agg(F.collect_list(whole).alias("by_place"))
    common = F.aggregate(F.slice("by_place", 2, F.col("length")), F.get("by_place", F.lit(0)), lambda a, b: F.array_intersect(a, b))
    found = line.where(F.size("by_place") == F.col("length")).select("phrase", "path", F.size(common).cast("long").alias("matches"))
    return found.where("matches > 0").groupBy("phrase", "path").agg(F.sum("matches").alias("matches"))


def ranked_matches(matches: DataFrame, lengths: DataFrame) -> DataFrame:
    """``(phrase, rank, path, matches, score)``: each phrase's files, best first; equal scores by path.

    ``lengths (path, tokens)`` holds every file with tokens.  A file scores
    higher the more matches it has for its length, and the fewer files match the phrase.
    All ranks come from one distributed sort, so a phrase that every file holds needs no task of its own.
    """
    files, mean = lengths.agg(F.count(F.lit(1)), F.avg("tokens")).first()
    phrases = matches.groupBy("phrase").agg(F.count(F.lit(1)).alias("df"))
    # One row for each phrase.
    before = F.sum("df").over(Window.orderBy("phrase").rowsBetween(Window.unboundedPreceding, -1))
    phrases = phrases.withColumn("before", F.coalesce(before, F.lit(0)))
    rarity = F.log(1 + (files - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = F.col("tokens") / F.lit(mean or 1.0)
    score = rarity * (SATURATION + 1) * F.col("matches") / (F.col("matches") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
    scored = matches.join(lengths, "path").join(phrases, "phrase").select("phrase", "path", "matches", score.alias("score"), "before")
    ranked = global_rank(scored, [F.asc("phrase"), F.desc("score"), F.asc("path")], "matches")
    return ranked.select("phrase", (F.col("rank") - F.col("before")).cast("int").alias("rank"), "path", "matches", "score")
