"""Packed token files against the tokenizer library, and ranked search against a plain scan.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from wordtally.llm import ranked_search, token_files

SCHEMA = "doc_id long, text string, file int, part int, query string"
ODD = [None, "", " \n", "<|endoftext|>", "!", "É è Ünï", "a" * 50_000, "word " * 40_000, "same", "same"]


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i if ids is None else ids[i], t, 1, 2, "q") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@given(st.integers(1, 32), st.data())
@settings(max_examples=60, deadline=None)
def test_packed_ids_take_their_bits_and_come_back(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2 ** bits - 1), max_size=300)), "<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) // 64) * 8 * bits
    assert token_files.unpack(packed, bits)[:len(ids)].tolist() == ids.tolist()


def test_any_range_of_a_file_can_be_read(tmp_path):
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 50_257, 3 * token_files.BLOCK_IDS + 77).astype("<u4")
    path = str(tmp_path / "ids.bin")
    with pa.OSFile(path, "wb") as out:
        writer = token_files.Writer(out, 17)
        for part in np.array_split(ids, [5, 5, 100_000, 199_000]):
            writer.add(part)
        writer.finish()
    reader = token_files.Reader(pa.OSFile(path))
    assert reader.count == len(ids)
    for first, count in [(0, len(ids)), (0, 0), (len(ids), 0), (65_535, 2), (65_536, 65_536), (len(ids) - 1, 1), (1000, 150_000)]:
        assert np.array_equal(reader.ids(first, count), ids[first:first + count])
    with pytest.raises(ValueError):
        reader.ids(len(ids), 1)


def test_files_hold_every_document_in_order_of_its_id(spark, tmp_path):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["the", "Thing", "éa", "12", "\n"], k=rng.randint(0, 400))) for _ in range(60)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    ids[4], ids[9] = None, ids[8]  # a missing id and a repeated one
    path = str(tmp_path / "files")
    token_files.write_token_files(documents(spark, texts, ids), path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(((i is not None, i or 0), [*vocabulary.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in zip(ids, texts))
    assert [((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    lengths = [len(x) for _, x in want]
    assert [r.n_tokens for r in rows] == lengths and [r.start for r in rows] == [0, *np.cumsum(lengths)[:-1].tolist()]
    size = sum(f.stat().st_size for f in (tmp_path / "files").glob("ids-*.bin"))
    assert size < 2 * sum(lengths) + 1000 * len(list((tmp_path / "files").glob("ids-*.bin")))


def test_no_documents_make_no_files(spark, tmp_path):
    token_files.write_token_files(documents(spark, ["x"]).where("doc_id < 0"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


# --- ranked search ----------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item_id in {i for i, _ in items}:
        query = {t for i, text in items if i == item_id for t in plain_terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in query}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, block_bytes", [(5, 1 << 20), (50, 1 << 20), (3, 200)])
def test_ranking_equals_a_plain_scan(spark, k, block_bytes):
    rng = random.Random(k)
    vocabulary = [f"{a}{b}" for a in ("Ab", "é", "x", "0") for b in range(40)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    texts = ODD + [text(rng.randint(1, 60)) for _ in range(400)] + ["ab0 É0 ties"] * 30
    ids = [None if i == 12 else i for i in range(len(texts))]
    items = [(1, text(20)), (2, "ab0"), (3, None), (4, "unseen"), (5, text(5)), (5, text(5)), (5, text(5)), (None, "TIES x1"), (7, "word same")]
    got = ranked_search.ranked(documents(spark, texts, ids), spark.createDataFrame(items, "item_id long, text string"), k, block_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_ranking(list(zip(ids, texts)), items, k)


def test_new_candidates_stop_without_losing_a_result(monkeypatch):
    rng = np.random.default_rng(5)
    for _ in range(50):
        postings = []
        for share, most in ((0.05, 900), (0.1, 500), (0.5, 60), (0.9, 30)):
            own = np.flatnonzero(rng.random(300) < share)
            postings.append((own, rng.integers(1, most, len(own))))
        postings = [p for p in postings if len(p[0])]
        exact = np.zeros(300, np.int64)
        for own, gains in postings:
            exact[own] += gains
        got = ranked_search.score_query(postings, 300, 10, 1)
        tenth = np.sort(exact)[-10]
        assert np.array_equal(got[exact >= tenth], exact[exact >= tenth]) and (got <= exact).all()
        assert (got == 0).sum() > (exact == 0).sum()  # some documents never became candidates


def test_search_without_documents_or_queries_finds_nothing(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.ranked(documents(spark, ODD).where("doc_id < 0"), items).collect() == []
    assert ranked_search.ranked(documents(spark, ODD), items.where("item_id < 0")).collect() == []


def test_terms_of_long_texts_come_whole(monkeypatch):
    text = ("ab,Cd " + "e" * 50 + "\x00" + "é" * 9).encode() * 7
    whole = [t for some in ranked_search.terms(text) for t in some]
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 5)
    assert [t for some in ranked_search.terms(text) for t in some] == whole == [t.encode() for t in plain_terms(text.decode())]
