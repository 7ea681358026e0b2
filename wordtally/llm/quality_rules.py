"""Quality rules for documents, tightened by the record of the host they come from.

Everything is a DataFrame expression.  A host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to their spread, so a
host with few documents is not judged by chance.  On hosts that fail often,
documents must also pass stricter limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.staging import staged

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
# Limits per word or line, in percent: for every document, and on hosts that fail often.
SYMBOL_PERCENT = (50, 10)
DUP_LINE_PERCENT = (50, 20)
# Shrunk failure rate from which a host counts as failing often.
HOST_RATE = 0.5

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _without(column: Column, characters: str) -> Column:
    return F.translate(column, characters, "")


def repeated_words(hashes: str, width: int = WINDOW_WORDS) -> Column:
    """Words that lie in a run of ``width`` words found twice or more, from the array of word hashes ``hashes``.

    Windows are hashed and sorted with their positions, so the work per document
    is n log n.  Documents without an equal pair of windows stop after one look.
    """
    n = F.size(hashes) - (width - 1)
    windows = F.when(n > 1, F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(hashes, i, width))))

    def covered(w: Column) -> Column:
        order = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        bind = lambda value, body: F.element_at(F.transform(F.array(value), body), 1)
        twice = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"]))
                                   | (F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        starts = bind(order, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"])))
        return bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width)))),
            F.lit(0), lambda a, b: a + b))

    return F.element_at(F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)), 1)


def with_counts(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``(row, counts)``: the document and its word, symbol, repeat and line counts (all long).

    ``row`` holds all columns, or without ``keep_text`` all but the text.

    Null text has no words.  A line repeats when it holds a word and equals an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = [F.col(f"`{c}`") for c in documents.columns if keep_text or c != "text"]
    frame = documents.select(F.struct(*columns).alias("row"), text.alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    frame = frame.select("row", "text", F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    count = lambda value, name: value.cast("long").alias(name)
    return frame.select("row", F.struct(
        count(F.size("hashes"), "n_words"), count(F.length(_without(F.col("text"), _SPACE)), "word_chars"),
        count(F.length("text") - F.length(_without(F.col("text"), _SYMBOLS)), "n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        count(F.coalesce(repeated_words("hashes"), F.lit(0)), "n_repeat_words"),
        count(F.size("lines"), "n_lines")).alias("counts"))


def _base_failed() -> Column:
    n = F.col("counts.n_words")
    return (n < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def _beyond(level: int) -> Column:
    return ((100 * F.col("counts.n_symbols") > SYMBOL_PERCENT[level] * F.col("counts.n_words"))
            | (100 * F.col("counts.n_dup_lines") > DUP_LINE_PERCENT[level] * F.col("counts.n_lines")))


def host_rates(counted: DataFrame, host: str = "row.source") -> DataFrame:
    """``(host, rate)``: the failure rate of each host's documents, shrunk by an empirical beta prior.

    The prior's mean and weight match the mean and the spread of the hosts' own
    rates (method of moments).  Documents without a host form one of their own.
    """
    failed = (_base_failed() | _beyond(0)).cast("double")
    hosts = counted.groupBy(F.col(host).cast("string").alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed).alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"))
    # A beta distribution with this mean and variance has weight mean (1 - mean) / variance - 1.
    prior = prior.select("mean", F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean"))
                                            / F.greatest("spread", F.lit(1e-6)) - 1).alias("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", (
        (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate"))


def with_verdicts(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``(row, counts, base_failed, kept)`` for every document.

    A document fails the base rules with fewer than 20 words or over 30 percent
    repeated words.  It is kept if it passes these and the limits for symbols
    and repeated lines, which are stricter on hosts that fail often.
    """
    counted = staged(with_counts(documents, keep_text), "quality-counts")
    rates = host_rates(counted)
    return counted.join(rates, F.col("row.source").cast("string").eqNullSafe(F.col("host")), "left").select(
        "row", "counts", _base_failed().alias("base_failed"),
        (~_base_failed() & ~_beyond(0) & ~((F.col("rate") >= HOST_RATE) & _beyond(1))).alias("kept"))
