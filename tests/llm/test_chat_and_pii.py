"""Chat formatting and personal data.  All turns, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from wordtally.llm import chat_format, pii

ROLES = ["user", "assistant", "system", None, "odd\nrole<|im_sep|>"]


def test_turns_and_loss_text_read_back_from_the_markup(spark):
    rng = random.Random(1)
    parts = ["</s>", "[INST]", "<|im_end|>", "<|im_start|>", "\\", "<", "|", "a", "é", "\n", "[/INST]", "<\\s>"]
    rows = [(c if c else None, rng.choice([None, *range(6)]), rng.choice(ROLES),
             rng.choice([None, "", "".join(rng.choices(parts, k=9))])) for c in range(20) for _ in range(rng.randint(1, 9))]
    rows += rows[:5] + [(99, 0, "user", "x" * 200_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, loss string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.segments(df)).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(turns)
    for conv, own in turns.items():
        own.sort(key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.read_back(chat_format.segments(df.limit(0))).count() == 0


def test_controls_never_survive_in_texts():
    template, rng = chat_format.Template(), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(["</s", ">", "<s", "<|im_", "end|", "[INST", "]", "\\", "<", "<SYS>>"], k=8))
        escaped = template.escape(text)
        assert not any(c in escaped for c in template.controls) and template.unescape(escaped) == text


@pytest.mark.parametrize("roles, good", [("sua", 3), ("ua", 2), ("uu", 1), ("au", 0), ("uas", 2), ("uaua", 4)])
def test_turn_order_follows_the_state_machine(spark, roles, good):
    names = {"s": "system", "u": "user", "a": "assistant"}
    df = spark.createDataFrame([(1, i, names[r], "t") for i, r in enumerate(roles)], "conv_id long, turn int, role string, text string")
    flags = {r.turn_no: r.in_order for r in chat_format.segments(df).collect()}
    assert flags == {i: i < good for i in range(len(roles))}


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.findall("[0-9]", t)) <= 19 and pii.luhn(t)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.findall("[0-9]", t)) <= 15),
}


def test_base_kinds_equal_their_patterns():
    rng = random.Random(3)
    parts = ["a", "é", "@", ".", "b.c", "12", "255", "256", "1.2.3.4", " ", "-", "+", "(", "4111 1111 1111 1111", "5500-0000-0000-0004", "%", "٣"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [(k, *m.span()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [s[:3] for s in pii.find(text) if s[0] in PLAIN] == want


def test_account_numbers_end_where_their_country_says():
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "AT611904300234573201"]
    found = lambda text: [text[start:end] for kind, start, end, _ in pii.find(text) if kind == "iban"]
    for number in numbers:
        for after in ("", " BIC", " KONTO", " 12", " 2024 EUR", ", BIC", " and"):
            assert found(f"pay to {number}{after}") == [number]
        assert found(f"{number}X") == found(f"{number[:-1]} BIC") == []
    assert found(" ".join(numbers)) == numbers
    assert found(f"REF AB12 3456 7890 {numbers[0]}") == numbers[:1]


def test_checksums_context_and_odd_rows(spark):
    assert pii.luhn("4111 1111 1111 1111") and not pii.luhn("4111 1111 1111 1112")
    assert [s[0] for s in pii.find("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert pii.find("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert [s[0] for s in pii.find("her SSN is 123-45-6789")] == ["ssn"] and pii.find("part 123-45-6789") == []
    plain, near = pii.find("x 4111111111111111")[0], pii.find("card 4111111111111111")[0]
    assert near[3] > plain[3]
    texts = [None, "", "1" * 300_000, "a" * 300_000, "@" * 9999, "a@b.co", "a@b.co"]
    df = spark.createDataFrame([(i, t, "s", "r") for i, t in enumerate(texts)], "doc_id long, text string, spans string, row string")
    got = {r.row.doc_id: [s.kind for s in r.spans] for r in pii.with_personal_data(df).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [], 5: ["email"], 6: ["email"]}
    assert pii.with_personal_data(df.limit(0)).count() == 0
