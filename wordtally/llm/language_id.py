"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with a language; the document's
probabilities are the mean over its bytes.  Texts run through it in segments
of fixed length, many at a time, so long texts cost no more memory than short
ones and no part of a text is left out.  It is trained in numpy by
backpropagation through time on a bounded sample of labelled segments of
every language, so rare languages are learned however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.staging import staged

SEGMENT_BYTES = 64
UNITS = 8
# Most distinct texts of each language that training reads, about the most of all languages, and segments it takes from each.
SAMPLE_TEXTS = 2000
SAMPLE_TOTAL = 40_000
SAMPLE_SEGMENTS = 4
STEPS = 300
BATCH = 256
# Segments that run through the network together.
LANES = 2048
UNKNOWN = "und"


@dataclass
class Network:
    """Weights by direction (first axis); the rows of gates are update, reset, candidate."""

    languages: list[str]
    inputs: np.ndarray  # 2 x 3 units x 256 bytes, biases included
    recurrent: np.ndarray  # 2 x 3 units x units
    output: np.ndarray  # 2 x languages x units
    bias: np.ndarray  # languages x 1

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def _states(net: Network, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states (direction, time, unit, lane) for ``data`` (time, lane); with ``keep``, what training needs."""
    steps, lanes = data.shape
    units = net.recurrent.shape[2]
    states, saved = np.empty((2, steps, units, lanes), net.inputs.dtype), []
    for way, rows in enumerate((data, data[::-1])):
        h = np.zeros((units, lanes), net.inputs.dtype)
        for t in range(steps):
            x = np.take(net.inputs[way], rows[t], axis=1)
            u = net.recurrent[way] @ h
            gates = x[:2 * units]
            gates += u[:2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            z, r, inner, n = gates[:units], gates[units:], u[2 * units:], x[2 * units:]
            n += r * inner
            np.tanh(n, out=n)
            if keep:
                saved.append((h, z, r, inner, n))
            h = np.subtract(h, n, out=states[way, t])
            h *= z
            h += n
    return states, saved


def _probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """Language probabilities (time, language, lane)."""
    p = np.matmul(net.output[0], states[0])
    p += np.matmul(net.output[1], states[1])[::-1]
    p += net.bias
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def _gradients(net: Network, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all positions and its gradients, by backpropagation through time."""
    states, saved = _states(net, data, keep=True)
    _, steps, units, lanes = states.shape
    p = _probabilities(net, states)
    loss = -float(np.log(p[:, labels, np.arange(lanes)] + 1e-9).mean())
    p[:, labels, np.arange(lanes)] -= 1
    p /= steps * lanes
    d_inputs, d_recurrent, d_output = (np.zeros_like(w) for w in net.weights[:3])
    for way, (rows, d_p) in enumerate(((data, p), (data[::-1], p[::-1]))):
        d_output[way] = np.einsum("tlb,tub->lu", d_p, states[way])
        carry, d_x = np.zeros_like(states[0, 0]), np.empty((steps, 3 * units, lanes), p.dtype)
        for t in reversed(range(steps)):
            h, z, r, inner, n = saved[way * steps + t]
            d = net.output[way].T @ d_p[t] + carry
            d_n = d * (1 - z) * (1 - n * n)
            d_x[t] = np.concatenate([d * (h - n) * z * (1 - z), d_n * inner * r * (1 - r), d_n])
            d_u = d_x[t].copy()
            d_u[2 * units:] *= r
            d_recurrent[way] += d_u @ h.T
            carry = d * z + net.recurrent[way].T @ d_u
        for row in range(3 * units):
            d_inputs[way, row] = np.bincount(rows.ravel(), weights=d_x[:, row].ravel(), minlength=256)
    return loss, [d_inputs, d_recurrent, d_output, p.sum(axis=(0, 2))[:, None]]


def train(segments: list[bytes], labels: list[str], units: int = UNITS, steps: int = STEPS, seed: int = 0) -> Network:
    """A network fitted to labelled segments (Adam, falling step size).  Classes count alike, however rare."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = Network(languages, rng.normal(0, 0.3, (2, 3 * units, 256)).astype(np.float32),
                  rng.normal(0, units ** -0.5, (2, 3 * units, units)).astype(np.float32),
                  rng.normal(0, 0.3, (2, len(languages), units)).astype(np.float32), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2:
        return net
    data = np.zeros((len(segments), max(map(len, segments))), np.uint8)
    for i, s in enumerate(segments):
        data[i] = np.resize(np.frombuffer(s, np.uint8), data.shape[1])  # shorter ones repeat
    target = np.searchsorted(languages, labels)
    own = [np.flatnonzero(target == k) for k in range(len(languages))]
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(rows, BATCH // len(own) + 1) for rows in own])
        _, gradients = _gradients(net, data[pick].T, target[pick])
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, v in zip(net.weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """The mean over all bytes of each (non-empty) text of the position's language probabilities."""
    sizes = np.array([len(t) for t in texts])
    pieces = -(-sizes // SEGMENT_BYTES)
    owner = np.repeat(np.arange(len(texts)), pieces)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(SEGMENT_BYTES, sizes[owner] - start * SEGMENT_BYTES)
    data = np.zeros((len(owner), SEGMENT_BYTES), np.uint8)
    data[np.arange(SEGMENT_BYTES) < length[:, None]] = np.frombuffer(b"".join(texts), np.uint8)
    total = np.zeros((len(texts), len(net.languages)))
    order = np.argsort(length, kind="stable")  # segments of one length run together, so padding is never read
    for size in np.unique(length).tolist():
        same = order[np.searchsorted(length[order], size):np.searchsorted(length[order], size, side="right")]
        for i in range(0, len(same), LANES):
            rows = same[i:i + LANES]
            p = _probabilities(net, _states(net, np.ascontiguousarray(data[rows, :size].T))[0]).sum(axis=0)
            np.add.at(total, owner[rows], p.T)
    return total / sizes[:, None]


def labelled_segments(documents: DataFrame, most: int = SAMPLE_TEXTS, total: int = SAMPLE_TOTAL) -> tuple[list[bytes], list[str]]:
    """``SAMPLE_SEGMENTS`` segments from anywhere in each of up to ``most`` distinct texts of every ``lang``.

    With so many languages that this would exceed ``total`` texts, each has an equal share of ``total``, but one text at least.
    """
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The smallest hashes are a uniform sample that is the same in every run.
    keyed = rows.select(F.xxhash64("text").alias("h"), "lang", F.encode("text", "UTF-8").alias("b"))
    spots = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_SEGMENTS)), lambda i: F.substring(
        "b", F.pmod(F.xxhash64("h", i), F.greatest(F.lit(1), F.octet_length("b") - SEGMENT_BYTES)).cast("int") + 1, F.lit(SEGMENT_BYTES)))
    sizes = staged(keyed.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")), "language-sizes")
    most = max(1, min(most, total // max(1, sizes.count())))
    # About twice as many texts as needed pass, so what is ranked does not grow with the corpus and an estimate of their number will do.
    rank = F.pmod("h", F.lit(1 << 30))
    passed = keyed.join(sizes, "lang").where(rank * F.col("n") < (2 * most + 100) * float(1 << 30))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "h"))
    sample = passed.select("lang", rank.alias("rank"), "h", spots.alias("segments")).distinct().withColumn("place", first).where(
        F.col("place") <= most).select("lang", "place", "segments").collect()
    pairs = [(bytes(s), r.lang) for r in sorted(sample) for s in r.segments]
    return [s for s, _ in pairs], [lang for _, lang in pairs]


def with_language(documents: DataFrame, net: Network | None) -> DataFrame:
    """``(row, lang_pred, score)``: the language of every document's text and its pooled probability.

    ``row`` holds the other columns.  Text that is null or has no letter is
    ``und`` with score 0, and so is every text if ``net`` is None (nothing to learn from).
    """
    has_letter: Column = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), F.when(has_letter, F.col("text")).cast("binary").alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            known = [i for i, t in enumerate(texts) if t] if net else []
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                p = document_probabilities(net, [texts[i] for i in known])
                for i, best, score in zip(known, p.argmax(axis=1).tolist(), p.max(axis=1).tolist()):
                    names[i], scores[i] = net.languages[best], min(1.0, score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["row", "lang_pred", "score"])

    return rows.mapInArrow(label, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
