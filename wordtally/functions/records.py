"""Parsing of stored text records: ``word<TAB>count`` and ``metric<TAB>value``.

All checks are regular expressions and ANSI-safe casts (``try_cast``), so a
malformed line never fails a job; it is classified instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java patterns end in \z: "$" would also match before a trailing CR or LF.
WORD_PATTERN = "^[a-z0-9]+\\z"
DIGITS_PATTERN = "^[0-9]+\\z"
NEGATIVE_PATTERN = "^-[0-9]+\\z"
REPORT_LINE_PATTERN = "^([^\\t]+)\\t([^\\t]*)\\z"

# Reasons a stored count line is rejected, in the order they are tested.
COUNT_LINE_REASONS = ("empty", "no_tab", "extra_field", "bad_word", "negative", "bad_count", "zero")

INT32_MIN = -2147483648
UINT32_RANGE = 4294967296  # 2^32: what a count lost when it wrapped below zero


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(line: Column | str) -> Column:
    """The line cut at every TAB (limit -1, so empty fields are kept)."""
    return F.split(_col(line), "\\t", -1)


def count_line_word(line: Column | str) -> Column:
    return F.element_at(tab_fields(line), 1)


def count_line_value(line: Column | str) -> Column:
    """The count field as a 64-bit value, null when it is not plain digits or overflows."""
    field = F.element_at(tab_fields(line), 2)
    return F.when(F.regexp_like(field, F.lit(DIGITS_PATTERN)), field.try_cast("bigint"))


def count_line_reason(line: Column | str) -> Column:
    """Why a ``word<TAB>count`` line is malformed, or null for a valid line.

    A valid line has exactly one TAB, a word of ASCII lowercase letters and
    digits, and a count of plain digits that fits a bigint and is positive.
    """
    ln = _col(line)
    fields = tab_fields(ln)
    word = F.element_at(fields, 1)
    count = F.element_at(fields, 2)
    value = count.try_cast("bigint")
    return (
        F.when(ln == F.lit(""), F.lit("empty"))
        .when(F.size(fields) < 2, F.lit("no_tab"))
        .when(F.size(fields) > 2, F.lit("extra_field"))
        .when(~F.regexp_like(word, F.lit(WORD_PATTERN)), F.lit("bad_word"))
        .when(F.regexp_like(count, F.lit(NEGATIVE_PATTERN)), F.lit("negative"))
        .when(~F.regexp_like(count, F.lit(DIGITS_PATTERN)) | value.isNull(), F.lit("bad_count"))
        .when(value == F.lit(0), F.lit("zero"))
    )


def parsed_count_line(line: Column | str) -> Column:
    """struct(word, cnt, reason): word and cnt are set only for valid lines."""
    ln = _col(line)
    reason = count_line_reason(ln)
    fields = tab_fields(ln)
    valid = reason.isNull()
    return F.struct(
        F.when(valid, F.element_at(fields, 1)).alias("word"),
        F.when(valid, F.element_at(fields, 2).try_cast("bigint")).alias("cnt"),
        reason.alias("reason"),
    )


def wrapped_count(line: Column | str) -> Column:
    """The stored negative count of a line that wrapped below zero in 32 bits, else null.

    Such a line is word, one TAB and ``-digits`` with a value of at least -2^31.
    """
    ln = _col(line)
    fields = tab_fields(ln)
    word = F.element_at(fields, 1)
    count = F.element_at(fields, 2)
    value = count.try_cast("bigint")
    ok = (
        (F.size(fields) == 2)
        & F.regexp_like(word, F.lit(WORD_PATTERN))
        & F.regexp_like(count, F.lit(NEGATIVE_PATTERN))
        & (value >= F.lit(INT32_MIN))
    )
    return F.when(ok, value)


def report_metric(line: Column | str) -> Column:
    """Metric name of a ``metric<TAB>value`` line, null if the line is not of that form."""
    return F.when(F.regexp_like(_col(line), F.lit(REPORT_LINE_PATTERN)),
                  F.regexp_extract(_col(line), REPORT_LINE_PATTERN, 1))


def report_value(line: Column | str) -> Column:
    """Value text of a ``metric<TAB>value`` line, null if the line is not of that form."""
    return F.when(F.regexp_like(_col(line), F.lit(REPORT_LINE_PATTERN)),
                  F.regexp_extract(_col(line), REPORT_LINE_PATTERN, 2))


def as_long(value: Column | str) -> Column:
    """Integer value of a report field, null when it is not a plain (optionally signed) integer."""
    v = _col(value)
    return F.when(F.regexp_like(v, F.lit("^-?[0-9]+\\z")), v.try_cast("bigint"))


def as_percent(value: Column | str) -> Column:
    """Number of a ``12.34%`` field; ``NaN%`` and anything unparsable give null."""
    v = F.regexp_replace(_col(value), "%\\z", "")
    return F.when(F.regexp_like(v, F.lit("^-?[0-9]+(\\.[0-9]+)?\\z")), v.try_cast("double"))
