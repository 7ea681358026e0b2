"""Tokenizer, line-splitting and layout rules against literal cases and a plain-Python model."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordtally.functions.layout import alphabet_bucket, hash_shard
from wordtally.functions.text import is_blank, split_words, strip_words, text_lines

# (input, strip tokens, split tokens); made-up strings, including an address-like one.
TOKEN_CASES = [
    ("Hello, hello HELLO!", "hello hello hello", "hello hello hello"),
    ("don't stop", "dont stop", "don t stop"),
    ("state-of-the-art", "stateoftheart", "state of the art"),
    ("3.14 1,000 007", "314 1000 007", "3 14 1 000 007"),
    ("a_b a@b.io", "ab abio", "a b a b io"),
    ("caf\xe9 Stra\xdfe", "caf strae", "caf stra e"),
    ("a\xf1o", "ao", "a o"),
    ("--- !!!", "", ""),
    ("", "", ""),
    ("a\tb\fc", "a b c", "a b c"),
    ("a\vb", "ab", "a b"),
    ("a\xa0b", "ab", "a b"),
    ("中文 abc中文def", "abcdef", "abc def"),
    ("\N{KELVIN SIGN}9", "k9", "k9"),
    ("İstanbul", "istanbul", "i stanbul"),
    ("x\r\ny\rz\n", "x y z", "x y z"),
    ("﻿bom", "bom", "bom"),
]


def test_token_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    rows = df.select("text", strip_words("text").alias("a"), split_words("text").alias("b")).collect()
    got = {r.text: (" ".join(r.a), " ".join(r.b)) for r in rows}
    for text, strip, split in TOKEN_CASES:
        assert got[text] == (strip, split), text


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = df.select(strip_words("text").alias("a"), split_words("text").alias("b"), text_lines("text").alias("c")).first()
    assert row.a is None and row.b is None and row.c is None


def model_strip(text: str) -> list[str]:
    pieces = re.split("[ \t\n\r\f]+", text.lower())
    cleaned = ["".join(ch for ch in p if ch in "abcdefghijklmnopqrstuvwxyz0123456789") for p in pieces]
    return [c for c in cleaned if c]


def model_split(text: str) -> list[str]:
    return [p for p in re.split("[^a-z0-9]+", text.lower()) if p]


ALPHABET = "aZz09 \t\n\r\f\v\xa0-'._@é中Kİ﻿\x00"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_tokenizers_match_python_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(strip_words("text").alias("a"), split_words("text").alias("b")).collect()
    for text, row in zip(texts, rows):
        assert row.a == model_strip(text)
        assert row.b == model_split(text)


LINE_CASES = [
    ("a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
    ("a\n", ["a"]),
    ("a", ["a"]),
    ("\n", [""]),
    ("a\r\n", ["a"]),
    ("a\n\n", ["a", ""]),
]


@pytest.mark.parametrize("text,lines", LINE_CASES)
def test_text_lines(spark, text, lines):
    assert spark.createDataFrame([(text,)], "text string").select(text_lines("text").alias("l")).first().l == lines


def test_empty_text_has_no_lines(spark):
    assert spark.createDataFrame([("",)], "text string").select(text_lines("text").alias("l")).first().l is None


def test_blank_lines(spark):
    rows = spark.createDataFrame([("",), (" \t\r\f",), (" ",), ("x",), (" ",)], "t string").select(
        is_blank("t").alias("b")).collect()
    assert [r.b for r in rows] == [True, True, False, False, False]


# (word, alphabet bucket, shard of 4)
LAYOUT_CASES = [
    ("0", 0, 3), ("10", 0, 0), ("9", 0, 0), ("a", 0, 0), ("fz", 0, 1), ("g", 1, 2),
    ("internationalization", 1, 3), ("nz", 1, 1), ("o", 2, 2), ("sz", 2, 0), ("t", 3, 3), ("zz", 3, 1),
]


def test_buckets_and_shards(spark):
    df = spark.createDataFrame([(w,) for w, _, _ in LAYOUT_CASES], "word string")
    rows = {r.word: (r.b, r.s) for r in df.select("word", alphabet_bucket("word").alias("b"),
                                                  hash_shard("word", 4).alias("s")).collect()}
    for word, bucket, shard in LAYOUT_CASES:
        assert rows[word] == (bucket, shard), word


def java_hash_shard(word: str, n: int) -> int:
    h = 1
    for b in word.encode("ascii"):
        h = (31 * h + b) % 2147483648
    return h % n


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcxyz0189", min_size=1, max_size=40), min_size=1, max_size=10),
       st.sampled_from([2, 4, 8, 64]))
def test_shard_matches_rolling_hash(spark, words, n):
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = [r.s for r in df.select(hash_shard("word", n).alias("s")).collect()]
    assert got == [java_hash_shard(w, n) for w in words]


def test_bucket_edge_values(spark):
    df = spark.createDataFrame([(None,), ("",), ("Zebra",), ("Apple",), ("ñ",)], "word string")
    assert [r.b for r in df.select(alphabet_bucket("word").alias("b")).collect()] == [0, 0, 3, 0, 0]
