"""Column expressions that turn text into lines and words.

Everything here is a plain Spark Column built from built-in functions, so it
runs inside whole-stage codegen on the executors and never calls Python.

Two tokenizers are supported and they deliberately give different answers:

* ``strip``: lowercase, cut at runs of the five separators below, then delete
  every character that is not an ASCII letter or digit from each piece.
  ``don't`` becomes ``dont`` and ``state-of-the-art`` becomes ``stateoftheart``.
* ``split``: lowercase, then cut at every run of characters that are not ASCII
  letters or digits. ``don't`` becomes ``don`` and ``t``.

Both drop empty pieces.  ``lower`` follows the JVM's root-locale full Unicode
mapping, so the Kelvin sign becomes ``k`` and dotted capital I becomes ``i``
followed by a combining dot (which strip deletes and split cuts at).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only characters that separate strip tokens: space, TAB, LF, CR and FF.
# Vertical tab and no-break space are not separators; their neighbours join.
STRIP_SEPARATORS = " \t\n\r\f"

# What strip keeps: ASCII lowercase letters, digits and the five separators.
STRIP_KEEP = frozenset("abcdefghijklmnopqrstuvwxyz0123456789" + STRIP_SEPARATORS)
# Every other ASCII character, deleted with a character table (no regex).
STRIP_DELETE_ASCII = "".join(chr(i) for i in range(128) if chr(i) not in STRIP_KEEP)

# Java regular expressions used by the tokenizers.
NON_ASCII_RUN_PATTERN = "[^\\x00-\\x7F]+"
STRIP_SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"
SPLIT_PATTERN = "[^a-z0-9]+"

# A line ends at CRLF, CR or LF; one terminator at the very end adds no line.
LINE_BREAK_PATTERN = "\\r\\n|\\r|\\n"
FINAL_LINE_BREAK_PATTERN = "(\\r\\n|\\r|\\n)\\z"

TOKENIZERS = ("strip", "split")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda w: w != F.lit(""))


def strip_words(text: Column | str) -> Column:
    """Array of strip tokens of ``text`` in text order (null for null text).

    Deleting the unwanted characters from the whole text before cutting gives
    the same pieces as cleaning each piece, because the separators survive the
    deletion; it saves a per-token lambda.  Unwanted ASCII characters go by a
    character table and non-ASCII characters by whole runs, which is several
    times faster than a regex that deletes one character per match.
    """
    ascii_only = F.translate(F.lower(_col(text)), STRIP_DELETE_ASCII, "")
    cleaned = F.regexp_replace(ascii_only, NON_ASCII_RUN_PATTERN, "")
    return _non_empty(F.split(cleaned, STRIP_SPLIT_PATTERN))


def split_words(text: Column | str) -> Column:
    """Array of split tokens of ``text`` in text order (null for null text)."""
    return _non_empty(F.split(F.lower(_col(text)), SPLIT_PATTERN))


def words(text: Column | str, mode: str = "strip") -> Column:
    """Array of tokens of ``text`` under the named tokenizer."""
    if mode == "strip":
        return strip_words(text)
    if mode == "split":
        return split_words(text)
    raise ValueError(f"unknown tokenizer {mode!r}; expected one of {TOKENIZERS}")


def text_lines(text: Column | str) -> Column:
    """Array of the lines of a multi-line text.

    Null or empty text has no lines (null array).  Otherwise one final CRLF,
    CR or LF is removed and the rest is cut at every CRLF, CR or LF; empty
    pieces are lines too.
    """
    t = _col(text)
    body = F.regexp_replace(t, FINAL_LINE_BREAK_PATTERN, "")
    return F.when(t.isNotNull() & (t != F.lit("")), F.split(body, LINE_BREAK_PATTERN))


def is_blank(text: Column | str) -> Column:
    """True when a line is empty or holds only space, TAB, CR, FF or LF."""
    return F.regexp_like(_col(text), F.lit("^[ \\t\\r\\f\\n]*\\z"))


def is_hidden_name(name: Column | str) -> Column:
    """True for file names that folder readers skip: leading '_' or '.'."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")
