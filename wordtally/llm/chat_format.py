"""Formats conversations as marked-up training text with a loss mask.

A declarative template names the marker strings, the roles whose texts are
learned, and a finite-state machine over roles that says which role may speak
next.  Markers inside texts are escaped so that the original turns can be read
back exactly.

A conversation is formatted as a stream of turns in order.  Neither its turns
nor its text are held together, so one of any length takes constant memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """How turns are marked up and in which order roles may speak."""

    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    #: Further strings with a meaning to tokenizers or models, escaped in texts like the markers.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: frozenset[str] = frozenset({"assistant"})
    first_state: str = "start"
    #: State -> role -> next state; a role without an entry is out of order.
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control:
                raise ValueError(f"a control string needs two characters or more and no backslash: {control!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.before_role, self.before_text, self.after_text, *self.reserved)

    @cached_property
    def _inside(self) -> re.Pattern[str]:
        return re.compile(f"(?=(?:{'|'.join(map(re.escape, self.controls))}))(.)", re.DOTALL)

    def escape(self, text: str) -> str:
        """Doubles backslashes and breaks every control string with one after its first character."""
        return self._inside.sub(lambda m: m[1] + ESCAPE, text.replace(ESCAPE, 2 * ESCAPE))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


SEGMENTS = "conv_id long, turn_no long, text string, loss boolean, in_order boolean"


def segments(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, turn_no, text, loss, in_order)``: the formatted text of ``conversations (conv_id, turn, role, text)``.

    The texts of a conversation's segments, joined in order, are its formatted
    text; ``loss`` marks those to learn from.  ``in_order`` is false from the first
    turn on whose role the template does not allow there.  Turns are ordered by
    ``turn``, then role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty; rows without a ``conv_id`` form one
    conversation.  Partitions hold whole conversations, in order.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, state = object(), 0, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != now:
                    now, number, state = conv_id, 0, template.first_state
                state = template.order.get(state, {}).get(role)
                ok = state is not None
                out += [(conv_id, number, template.before_role + template.escape(role) + template.before_text, False, ok),
                        (conv_id, number, template.escape(text), role in template.learned, ok),
                        (conv_id, number, template.after_text, False, ok)]
                number += 1
            if out:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["conv_id", "turn_no", "text", "loss", "in_order"])

    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text").mapInArrow(render, SEGMENTS)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted text of each conversation holds, parsed from its markers.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn and
    ``loss_sha256`` the text under the loss mask, both unescaped; lengths are in code points.
    ``formatted`` must come from :func:`segments`, which keeps conversations whole and in order.
    """
    turn = re.compile("(.*?)".join(map(re.escape, (template.before_role, template.before_text, template.after_text))), re.DOTALL)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, started, open_text = None, False, ""
        turns = loss = None
        counts = [0, 0, 0]
        in_order = True

        def closed() -> list[tuple]:
            return [(now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], in_order)] if started else []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              names=[x.split()[0] for x in SUMMARY.split(", ")])

        for batch in batches:
            out = []
            for conv_id, _, text, learned, ok in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv_id != now:
                    out += closed()
                    now, started, open_text = conv_id, True, ""
                    turns, loss, counts, in_order = hashlib.sha256(), hashlib.sha256(), [0, 0, 0], True
                counts[2] += len(text)
                in_order &= ok
                if learned:
                    plain = template.unescape(text)
                    counts[1] += len(plain)
                    loss.update(plain.encode())
                open_text += text
                if text == template.after_text:
                    for role, said in turn.findall(open_text):
                        counts[0] += 1
                        turns.update(f"{template.unescape(role)}\n{template.unescape(said)}\n".encode())
                    open_text = ""
            if out:
                yield batch_of(out)
        if started:
            yield batch_of(closed())

    return formatted.mapInArrow(parse, SUMMARY)
