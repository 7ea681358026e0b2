"""Checks of a corpus before counting: line shapes, lost text, duplicates, inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import is_blank, is_hidden_name, words
from wordtally.sources.corpus import current_files


def line_token_histogram(lines: DataFrame, text_col: str = "text", mode: str = "strip") -> DataFrame:
    """``(tokens, lines)``: how many lines have each token count (0 included)."""
    return (
        lines.select(F.size(words(text_col, mode)).cast("long").alias("tokens"))
        .groupBy("tokens")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def non_ascii_loss(lines: DataFrame, text_col: str = "text", by: str = "file_id") -> DataFrame:
    """Per ``by``: lines, code points, code points above U+007F, lines holding one, and the share."""
    t = F.col(text_col)
    per_line = lines.select(
        by,
        F.length(t).cast("long").alias("cp"),
        F.length(F.regexp_replace(t, "[\\x00-\\x7F]", "")).cast("long").alias("na"),
    )
    agg = per_line.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cp").alias("code_points"),
        F.sum("na").alias("non_ascii"),
        F.count(F.when(F.col("na") > 0, True)).alias("lines_with_non_ascii"),
    )
    return agg.withColumn(
        "non_ascii_share",
        F.when(F.col("code_points") > 0, F.col("non_ascii") / F.col("code_points")),
    )


# Lines of nothing but white space, no-break and ideographic spaces included.
WHITE_SPACE_ONLY = r"^[\t-\r\x{85}\p{Z}]*\z"


def comparable_text(text_col: str = "text") -> F.Column:
    """Line text with one leading U+FEFF and one trailing CR removed."""
    t = F.col(text_col)
    no_bom = F.when(t.startswith("﻿"), F.substring(t, 2, 1 << 30)).otherwise(t)
    return F.regexp_replace(no_bom, "\\r\\z", "")


def duplicate_lines(lines: DataFrame, text_col: str = "text", by: str = "file_id") -> DataFrame:
    """Non-blank line texts found in at least two ``by`` groups: ``(text, files, occurrences)``.

    Counted per (text, file) first with map-side partial aggregation, so a
    text repeated millions of times is shipped once per map task and file.
    """
    per_file = (
        lines.select(by, comparable_text(text_col).alias("text"))
        .where(~F.regexp_like("text", F.lit(WHITE_SPACE_ONLY)))
        .groupBy("text", by)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("text")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))
        .where(F.col("files") >= 2)
    )


def exact_duplicate_files(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Files with identical content: ``(file_id, group_id, group_size)``.

    ``lines`` has one row per (file_id, line_no).  Content is compared line for
    line after removing one trailing CR.  Each file gets a fingerprint from
    independent 64-bit hashes of (position, text) summed per file, so no file
    is ever assembled in one row or one task; files are grouped by
    (line count, fingerprint) and every candidate is then checked line by line
    against the smallest file of its group, so a hash collision can never
    merge files whose lines differ.
    """
    text = F.regexp_replace(F.col(text_col), "\\r\\z", "")
    keyed = lines.select("file_id", "line_no", text.alias("t"))

    def half(h: F.Column, hi: bool) -> F.Column:
        # 32-bit halves, so sums over up to 2^31 lines cannot overflow a long.
        return F.shiftrightunsigned(h, 32) if hi else h.bitwiseAND(F.lit(0xFFFFFFFF))

    h1 = F.xxhash64(F.lit(1), "line_no", "t")
    h2 = F.xxhash64(F.lit(2), "line_no", "t")
    prints = keyed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(half(h1, True)).alias("a"), F.sum(half(h1, False)).alias("b"),
        F.sum(half(h2, True)).alias("c"), F.sum(half(h2, False)).alias("d"),
    )
    groups = prints.groupBy("n", "a", "b", "c", "d").agg(
        F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    members = prints.join(groups, ["n", "a", "b", "c", "d"]).select("file_id", "group_id", "n")
    # Line-for-line check against the group's smallest file.
    rep = keyed.select(F.col("file_id").alias("group_id"), "line_no", F.col("t").alias("rt"))
    matching = (
        keyed.join(members.select("file_id", "group_id"), "file_id")
        .join(rep, ["group_id", "line_no"])
        .groupBy("file_id", "group_id")
        .agg(F.count(F.when(F.col("t") == F.col("rt"), True)).alias("same"))
    )
    confirmed = members.join(matching, ["file_id", "group_id"]).where(F.col("same") == F.col("n"))
    sizes = confirmed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return confirmed.join(sizes, "group_id").select("file_id", "group_id", "group_size")


def file_inventory(files: DataFrame, lines: DataFrame, mode: str = "strip") -> DataFrame:
    """Per listed file: hidden, current, stored rows, distinct lines, blank lines and tokens.

    Stored copies are counted while they are removed, in one aggregation keyed
    by (file_id, byte_offset), which spreads even the largest file evenly.
    """
    per_line = lines.groupBy("file_id", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("text").alias("text")
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank("text"), True)).alias("blank_lines"),
        F.sum(F.size(words("text", mode))).cast("long").alias("tokens"),
    )
    cur = current_files(files).select("file_id", F.lit(True).alias("current"))
    zero = F.lit(0).cast("long")
    return (
        files.select("file_id", "path", is_hidden_name("file_name").alias("hidden"))
        .join(cur, "file_id", "left")
        .join(per_file, "file_id", "left")
        .select(
            "file_id", "path", "hidden",
            F.coalesce("current", F.lit(False)).alias("current"),
            *[F.coalesce(c, zero).alias(c) for c in ("stored_rows", "lines", "blank_lines", "tokens")],
        )
    )
