"""Column expressions that place a word in an output file.

* Alphabet buckets split the vocabulary by first letter into four ranges so
  that each output file covers a contiguous, sorted slice of the alphabet.
* Hash shards spread words evenly over ``n`` files with the classic string
  hash ``h = 31 * h + byte`` (kept below 2^31 at every step), which gives the
  same placement as the default partitioner of the original tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First-letter ranges of the four alphabet buckets, case ignored:
# a-f -> 0, g-n -> 1, o-s -> 2, t-z -> 3; anything else (digits, other
# characters, empty or null) -> 0.
ALPHABET_RANGES = (("a", "f", 0), ("g", "n", 1), ("o", "s", 2), ("t", "z", 3))
ALPHABET_BUCKETS = 4

HASH_MODULUS = 2147483648  # 2^31: the hash stays a non-negative 31-bit value
HASH_MULTIPLIER = 31
HASH_SEED = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alphabet_bucket(word: Column | str) -> Column:
    """Bucket 0-3 of a word by its first character, ignoring case."""
    first = F.lower(F.substring(_col(word), 1, 1))
    expr = None
    for lo, hi, bucket in ALPHABET_RANGES:
        cond = first.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(0)).cast("int")


def word_hash(word: Column | str) -> Column:
    """31-based rolling hash of the word's characters, modulo 2^31.

    Tokenizer output is ASCII only, so characters and bytes coincide.  The
    modulus is applied inside the fold so no step can overflow a long.
    """
    w = _col(word)
    return F.aggregate(
        F.when(F.length(w) > 0, F.split(w, "")).otherwise(F.array().cast("array<string>")),
        F.lit(HASH_SEED).cast("long"),
        lambda h, c: (h * F.lit(HASH_MULTIPLIER) + F.ascii(c)) % F.lit(HASH_MODULUS),
    )


def hash_shard(word: Column | str, n: int | Column = 4) -> Column:
    """Shard 0..n-1 of a word under the rolling hash."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (word_hash(word) % n_col).cast("int")
