"""Line removal, near-duplicate groups, packing, benchmark passages and quality rules against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from wordtally.llm import decontamination, line_dedup, packing, quality_rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i if ids is None else ids[i], t, "en", f"host{i % 3}" if i % 5 else None, None, "r", "k")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", " ", "\n\n", "one", "!!", "É è x", "a" * 70_000, "word " * 30_000, "\x00 nul ퟿", "one", "one"]


# --- packing ----------------------------------------------------------------------------------------

def test_pieces_match_the_vocabulary_and_fill_sequences_without_gaps(spark):
    rng = random.Random(1)
    texts = ODD[:7] + ["<|endoftext|> a  <|endoftext|><|endoftext|>b", "x" + " " * 1200 + "<|endoftext|>", "don't  stop\n\n\tnow 123 ٣ \u0085   　x", "😀" * 40,
                       " " * 3000 + "\n" * 2000 + "x" + "\t" * 1001, "a" + "\u3000" * 1500 + "\x1c" * 1500 + " b"] + [
        " ".join(rng.choices(["the", "Thing", "éa", "12", "\n", "###"], k=rng.randint(1, 3000))) for _ in range(40)]
    rows = packing.packed(packing.token_pieces(documents(spark, texts))).collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(range(len(texts)))
    for doc_id, own in pieces.items():
        ids = np.array(vocabulary.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 2


def test_millions_of_spaces_are_tokenized():
    encode = packing.encoder(os.environ["TOKENIZER_DIR"]).encode
    assert encode(" " * 2_000_000 + "x")[-1:] == encode(" x") and len(encode("\n" * 2_000_000)) >= 1000


@pytest.mark.parametrize("size", [0, 1, 50, 20_000])
def test_plan_uses_every_piece_once_and_is_near_the_lower_bound(size):
    lengths = np.minimum(np.random.default_rng(size).lognormal(5.5, 1, size).astype(int) + 1, 1024).tolist()
    plan = packing.sequence_plan(dict(Counter(lengths)))
    used = Counter()
    for items, times in plan:
        assert sum(n * a for n, a in items.items()) <= 1024
        used.update({n: a * times for n, a in items.items()})
    assert used == Counter(lengths)
    assert sum(times for _, times in plan) <= 1.02 * sum(lengths) / 1024 + 2


def test_few_pieces_fill_the_fewest_sequences():
    lengths = np.minimum(np.random.default_rng(300).lognormal(5.5, 1, 300).astype(int) + 1, 1024).tolist()
    assert sum(times for _, times in packing.sequence_plan(dict(Counter(lengths)))) == -(-sum(lengths) // 1024)


def test_no_documents_no_pieces(spark):
    assert packing.packed(packing.token_pieces(documents(spark, []))).count() == 0


# --- near duplicates --------------------------------------------------------------------------------

def plain_fingerprint(text):
    words = SPACE.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices("alpha beta gamma delta Epsilon zeta".split(), k=rng.randint(1, 400))) for _ in range(60)]
    texts = ODD + base + [t + " tail" for t in base] + base[:5]
    ids = [None if i == 3 else 7 if i in (20, 21) else 1000 - i for i in range(len(texts))]
    got = simhash.near_duplicate_groups(documents(spark, texts, ids)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(list)
    for g, i in zip(group, ids):
        first[g] += [i] if i is not None else []
    want = Counter((i, p, min(first[g])) for i, p, g in zip(ids, prints, group))
    assert Counter((r.key.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = simhash.one_per_group(documents(spark, texts, ids))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(v) for v in first.values() if v)
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_trie_walk_finds_every_close_pair():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**63, 500, dtype=np.uint64)
    keys = np.unique(np.concatenate([keys] + [keys ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) for _ in range(2)]))
    got = {(int(a), int(b)) for x, y in simhash.trie_pairs(keys, 1, 2) for a, b in zip(x, y)}
    want = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
            if (int(keys[i]) ^ int(keys[j])).bit_count() <= 2 and int(keys[i]) >> 63 == int(keys[j]) >> 63}
    assert {(min(p), max(p)) for p in got} == want


# --- repeated passages ------------------------------------------------------------------------------

def plain_removal(texts, least):
    """Deletes each line inside a run of lines with enough words whose text occurred before as a whole."""
    rows = [(t or "").split("\n") for t in texts]
    seen, out = {}, []
    for d, lines in enumerate(rows):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = lines[i:j]
                if run[0].strip() and run[-1].strip() and sum(len(x.split()) for x in run) >= least:
                    seen.setdefault("\n".join(run), (d, i, j))
    for d, (text, lines) in enumerate(zip(texts, rows)):
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                first = seen.get("\n".join(lines[i:j]))
                if first and (first[0] != d or i >= first[2]):
                    gone.update(range(i, j))
        out.append(text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def test_later_repeats_of_passages_go(spark):
    rng = random.Random(4)
    lines = ["a b c", "d e", "f", "", "g h i j k l", "m n", "o  p", " "]
    texts = [None, ""] + ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(60)]
    got = line_dedup.without_repeats(documents(spark, texts), min_words=6)
    assert got.columns == [*documents(spark, []).columns, "lines_removed"]
    want = plain_removal(texts, 6)
    filled = lambda text: [x for x in (text or "").split("\n") if x.strip()]
    assert {r.doc_id: filled(r.text) for r in got.collect()} == {i: filled(t) for i, t in enumerate(want)}


def test_long_passages_go_and_clean_documents_stay(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    shared, clean = [line(30), line(25)], [line(40) for _ in range(6)]
    texts = ["\n".join([c, *shared, c[::-1]]) for c in clean] + ["short\nline"] * 3 + ["\n".join([shared[0], "x"])]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.without_repeats(documents(spark, texts)).collect()}
    assert got[0] == (texts[0], 0) and got[9] == (texts[9], 0) and got[7] == ("short\nline", 0)
    assert all(got[i] == (f"{c}\n{c[::-1]}", 2) for i, c in enumerate(clean) if i)
    assert line_dedup.without_repeats(documents(spark, [])).count() == 0
    assert line_dedup.without_repeats(documents(spark, ODD)).count() == len(ODD)


# --- benchmark passages -----------------------------------------------------------------------------

def plain_overlap(text, items, width):
    cut = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in x or ""))
    own, hit, found = cut(text), set(), set()
    for name, item in items:
        words = cut(item)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = words[i:i + width]
            for j in range(len(own) - len(window) + 1):
                if own[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(name)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_passages_equal_a_direct_search(spark, block_bytes):
    rng = random.Random(6)
    vocabulary = "a b c d é F g".split()
    items = [(str(i), rng.choice([None, "", " ".join(rng.choices([*vocabulary, "q"], k=rng.randint(3, 9)))])) for i in range(9)]
    texts = ODD[:7] + [" ".join(rng.choices([*vocabulary, "x", "Y"], k=rng.randint(1, 60))) for _ in range(60)]
    texts += texts[-3:]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.with_passages(documents(spark, texts), benchmark, width=4, block_bytes=block_bytes).collect()
    assert {r.row.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), r["items"]) for r in got} == {
        i: plain_overlap(t, items, 4) for i, t in enumerate(texts)}


def test_passages_are_cut_and_other_text_stays(spark):
    item = " ".join(f"item{i}" for i in range(12))
    texts = [f"Before it, {item.upper()}; after.", "Nothing here.", None, item]
    rows = decontamination.decontaminated(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert rows.columns == documents(spark, []).columns
    assert {r.doc_id: r.text for r in rows.collect()} == {0: "Before it, \n; after.", 1: "Nothing here.", 2: None, 3: "\n"}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {r.text for r in decontamination.decontaminated(documents(spark, texts), empty).collect()} == set(texts)


# --- quality rules ----------------------------------------------------------------------------------

def plain_counts(text):
    text = text or ""
    words, seen = SPACE.findall(text), set()
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    dup = 0
    for line in text.split("\n"):
        if SPACE.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


def test_rule_counts_equal_plain_ones(spark):
    rng = random.Random(7)
    texts = ODD + [" ".join(rng.choices(["a", "b#", "\n", "c|", "dd\x0be"], k=rng.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(map(str, range(300))), " ".join(map(str, range(20))) + " x " + " ".join(map(str, range(20)))]
    got = quality_rules.with_verdicts(documents(spark, texts)).collect()
    assert {r.row.doc_id: tuple(r.counts)[:5] for r in got} == {i: plain_counts(t) for i, t in enumerate(texts)}
    for r in got:
        assert r.base_failed == (r.counts.n_words < 20 or 100 * r.counts.n_repeat_words > 30 * r.counts.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.with_verdicts(documents(spark, [])).count() == 0


def test_limits_are_stricter_on_hosts_that_fail_often(spark):
    fine, marked = " ".join(map(str, range(100))), " ".join(f"{i}#" if i % 5 == 0 else str(i) for i in range(100))
    rows = [(i, "junk", None, "bad", None, "", "") for i in range(50)] + [(i, fine, None, "good", None, "", "") for i in range(50, 99)]
    rows += [(100, marked, None, "bad", None, "", ""), (101, marked, None, "good", None, "", ""), (102, fine, None, "bad", None, "", "")]
    kept = {r.row.doc_id: r.kept for r in quality_rules.with_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (kept[100], kept[101], kept[102]) == (False, True, True)
