"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every pattern is walked once from left to right.  A proposal that its
validator rejects is dropped without another try inside it.  Only bank
account numbers are tried from every place where one can start.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters on either side of a span that are searched for context words.
CONTEXT_CHARS = 60
CONTEXT_BONUS = 0.35
MIN_SCORE = 0.5

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


class Kind(NamedTuple):
    """A kind of personal data: how it is proposed, confirmed and scored."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern[str]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(text: str) -> bool:
    """The check digit of payment cards: every second digit from the right counts double."""
    own = [int(c) for c in reversed(digits(text))]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """The check digits of bank account numbers: the rearranged number leaves 1 when divided by 97."""
    own = text.replace(" ", "").upper()
    return 15 <= len(own) <= 34 and int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1


def _pattern(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from the @ so that long words cost no more than their length."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


# Characters of a bank account number by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_ACCOUNT_START = re.compile(r"\b[A-Z]{2}(?=[0-9]{2})")
_ACCOUNTS = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}\b" if n % 4 else r"\b"))
             for n in set(ACCOUNT_LENGTHS.values())}
_OTHER_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length, so a word or number that follows is not taken for a part of them.

    Countries without a known length may have any.
    """
    end = 0
    for start in _ACCOUNT_START.finditer(text):
        if start.start() >= end:
            found = _ACCOUNTS.get(ACCOUNT_LENGTHS.get(start[0]), _OTHER_ACCOUNT).match(text, start.start())
            if found and mod97(found[0]):
                end = found.end()
                yield found.span()


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _words(*words: str) -> re.Pattern[str]:
    return re.compile("|".join(words), re.IGNORECASE)


KINDS = (
    Kind("email", _emails, lambda t: True, 0.9, _words("mail", "contact")),
    # A run of digits is entered at its start only; from within, it would fail the same way.
    Kind("ip", _pattern(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _octets, 0.6, _words("address", "host", r"\bip\b", "server")),
    Kind("card", _pattern(r"[0-9](?:[ -]?[0-9])+"), lambda t: 13 <= len(digits(t)) <= 19 and luhn(t), 0.7,
         _words("card", "visa", "credit", "payment")),
    Kind("phone", _pattern(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(digits(t)) <= 15, 0.7,
         _words("phone", "call", "mobile", r"\btel")),
    Kind("iban", _accounts, lambda t: True, 0.8, _words("iban", "account", "bank")),
    # Without a checksum, only the words around it make this one likely enough.
    Kind("ssn", _pattern(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), lambda t: t[:3] not in ("000", "666") and t[0] != "9", 0.3,
         _words(r"\bssn\b", "social security")),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in code points, by kind as listed and then start; null text has none."""
    found = []
    for kind in KINDS:
        for start, end in kind.propose(text or ""):
            if kind.confirm(text[start:end]):
                near = f"{text[max(0, start - CONTEXT_CHARS):start]}\n{text[end:end + CONTEXT_CHARS]}"
                score = min(1.0, kind.score + CONTEXT_BONUS * bool(kind.context.search(near)))
                if score >= MIN_SCORE:
                    found.append((kind.name, start, end, round(score, 2)))
    return found


def with_personal_data(documents: DataFrame) -> DataFrame:
    """``(row, spans)``: each document's other columns than ``text`` and the personal data in its text.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``.
    Null and empty texts have none; repeated rows are searched each.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["row", "spans"])

    return rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: long, end: long, score: double>>")
