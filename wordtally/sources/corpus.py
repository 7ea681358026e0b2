"""The current corpus: which listed files a count job reads, and their lines.

A corpus is listed in two tables:

* ``corpus_files``: one row per file version (``file_id``, ``path``, ``folder``,
  ``file_name``, ``modified_at``, ``topic``, ...).  A re-uploaded path appears
  again under a new ``file_id``.
* ``corpus_lines``: one row per line as a line reader gives it (``file_id``,
  ``byte_offset``, ``line_no``, ``text``).  A retried load may have stored a
  row twice; rows equal in (``file_id``, ``byte_offset``) are copies.

A count job reads the *current* files: those whose name does not start with
``_`` or ``.`` (folder readers skip them), and per path only the newest
version (latest ``modified_at``, ties broken by the larger ``file_id``).

Scale notes: the file listing is metadata, far smaller than the lines, so the
join of lines to current files is normally a broadcast hash join chosen by
Catalyst from its size estimate (and revised by adaptive execution); with a
listing too large for that it becomes a sort-merge join whose skew (one file
may hold a large share of all lines) adaptive skew-join handling splits.  The
copy removal shuffles on (file_id, byte_offset), which spreads even the largest
file over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import is_hidden_name

# A file is dealt out in stretches of 2 ** 20 bytes, so that a very large one is not the work of one task.
STRETCH_BITS = 20


def latest_version(files: DataFrame) -> DataFrame:
    """Per path, the newest listed version (latest modified_at, then larger file_id)."""
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return files.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_files(files: DataFrame) -> DataFrame:
    """Files a folder-reading count job reads: visible names, newest version per path."""
    return latest_version(files.where(~is_hidden_name("file_name")))


def unique_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Drop stored copies: one row per (file_id, byte_offset); in ``parts`` partitions, if given.

    Copies are equal in every column, so whole rows are compared; that aggregates by hash, without sorting the text.
    Lines of a stretch of a file stay together, so that a count by file which follows adds up most words in place.
    """
    placed = lines.withColumn("_stretch", F.shiftright("byte_offset", STRETCH_BITS))
    return placed.repartition(*([parts] if parts else []), "file_id", "_stretch").distinct().drop("_stretch")


def current_lines(files: DataFrame, lines: DataFrame, *file_columns: str, parts: int | None = None) -> DataFrame:
    """Lines of the current files, one per (file_id, byte_offset); in ``parts`` partitions, if given.

    Returns ``file_id, byte_offset, line_no, text`` plus the requested columns
    of the file listing (for example ``path``, ``folder`` or ``topic``).
    """
    cur = current_files(files).select("file_id", *file_columns)
    # Filter to current files first (map side, no shuffle when broadcast), so the
    # copy-removal shuffle only moves lines that are read.
    joined = lines.select("file_id", "byte_offset", "line_no", "text").join(cur, "file_id")
    return unique_lines(joined, parts)


def clean_line_text(text: str = "text", byte_offset: str = "byte_offset") -> F.Column:
    """Text as a line reader gives it: a leading U+FEFF at offset 0 and one trailing CR removed."""
    t = F.col(text)
    no_bom = F.when((F.col(byte_offset) == 0) & t.startswith("﻿"), F.substring(t, 2, 1 << 30)).otherwise(t)
    return F.regexp_replace(no_bom, "\\r\\z", "")
