"""Likely misspellings: rare words one edit away from a much more frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root

MIN_LETTERS = 4
MIN_RATIO = 10


def spelling_corrections(counts: DataFrame, min_letters: int = MIN_LETTERS, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``(word, cnt, suggestion, suggestion_cnt)``: the most frequent correction of each word of ``counts (word, cnt)``.

    A correction is one inserted, deleted, replaced or swapped letter away and at
    least ``min_ratio`` times as frequent.  Two such words become equal when at most one letter is
    taken out of each, so words meet on a hash of what is left.  Only words with one
    more letter share what is left, so a key holds few words at any size of vocabulary.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.where(F.col("word").rlike(f"^[a-z]{{{min_letters},}}$")).select(
        F.xxhash64("word").alias("id"), "word", "cnt").checkpoint(eager=True)
    letter = lambda at: F.substring("word", at, F.lit(1))
    cut = F.transform(F.sequence(F.lit(1), F.length("word")), lambda at: F.struct(
        F.xxhash64(F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word")))).alias("left"),
        at.alias("at"), letter(at).alias("letter")))
    whole = F.array(F.struct(F.col("id").alias("left"), F.lit(0).alias("at"), F.lit("").alias("letter")))
    # A word has a row for each letter, so these rows carry its hash instead of the word.
    keyed = words.select("id", "cnt", F.explode(F.concat(whole, cut)).alias("key")).select("id", "cnt", "key.*")
    frequent = keyed.where(F.col("cnt") >= min_ratio).select(
        "left", F.col("id").alias("other"), F.col("cnt").alias("other_cnt"), F.col("at").alias("other_at"),
        F.col("letter").alias("other_letter"))
    one_edit = (F.col("at") == F.col("other_at")) | (F.col("at") == 0) | (F.col("other_at") == 0) | (
        (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("letter") == F.col("other_letter")))
    close = keyed.join(frequent, "left").where((F.col("other_cnt") >= min_ratio * F.col("cnt")) & one_edit).select("id", "other").distinct()
    suggested = words.select(F.col("id").alias("other"), F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))
    pairs = close.join(words, "id").join(suggested, "other").where(  # again, as other words may have equal hashes
        (F.col("suggestion_cnt") >= min_ratio * F.col("cnt")) & (F.levenshtein("word", "suggestion", 2) >= 0))
    best = F.min(F.struct((-F.col("suggestion_cnt")).alias("less"), "suggestion", "suggestion_cnt"))
    return pairs.groupBy("word", "cnt").agg(best.alias("best")).select(
        "word", "cnt", "best.suggestion", "best.suggestion_cnt")
