"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline

KINDS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64())])


def tables(folder, texts, items):
    rows = {"doc_id": range(len(texts)), "text": texts, "lang": ["en"] * len(texts), "source": [f"host{i % 7}" for i in range(len(texts))],
            "n_chars": [len(t or "") for t in texts]}
    pq.write_table(pa.table({k: list(v) for k, v in rows.items()}, schema=KINDS), f"{folder}/documents.parquet")
    pq.write_table(pa.table({"item_id": pa.array(range(len(items)), pa.int64()), "text": pa.array(items, pa.string())}), f"{folder}/benchmark.parquet")
    return str(folder)


def test_clean_documents_stay_and_planted_ones_go(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [a + b for a in ("ba", "ko", "ri", "ste", "mu", "lan") for b in ("n", "t", "ra", "lo", "mi", "sk", "ve", "do")]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = [text(120) for _ in range(40)]
    passage = text(80)
    item = text(12)
    texts = clean + [
        clean[0], clean[1],  # exact copies, 40 and 41
        f"{text(60)}\n{passage}\n{text(60)}", f"{text(60)}\n{passage}\n{text(60)}",  # one passage in two documents
        f"{text(50)} {item} {text(50)}",  # a benchmark item inside, 44
        None, "", "too short", "again and again " * 60]
    packed = corpus_pipeline.run(spark, tables(tmp_path, texts, [item])).collect()
    assert {r.doc_id for r in packed} == {*range(40), 42, 43, 44}
    size = {r.doc_id: r.length for r in packed}
    assert size[43] < 0.8 * size[42]  # without the repeated passage
    assert max(r.offset + r.length for r in packed) <= 1024


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(tmp_path, [], [])).collect() == []
