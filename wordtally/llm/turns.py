"""Numbers the turns of conversations and fingerprints what was said up to each, however long a conversation is.

Turns are sorted over all partitions, so one conversation may lie in many of
them.  Each task numbers and fingerprints the turns it holds; what earlier
partitions hold of the same conversation is added afterwards, from one row
for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.llm.staging import staged

# Odd multipliers of the two rolling hashes, modulo 2**64.
_BASES = np.array([0x9E3779B97F4A7C15 | 3, 0xC2B2AE3D27D4EB4F | 3], np.uint64)


def _powers(exponents: np.ndarray) -> np.ndarray:
    return np.power(_BASES[:, None], exponents.astype(np.uint64)[None, :])


_FINGERPRINTS = ("before_a", "before_b", "said_a", "said_b")


def numbered(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``turns`` with ``turn_no`` (from 1 within ``conv_id``), and 128 bits each for the turns ``before`` and up to this one (``said``).

    ``turns`` needs the columns ``conv_id`` (long) and ``content_a`` and ``content_b``,
    two hashes of what a turn says, which the result leaves out.  Equal
    sequences of turns have equal fingerprints; that of no turns is zero.
    Turns that ``order`` leaves tied come in any order.  Turns without a
    ``conv_id`` form one conversation.
    """
    kept = [f for f in turns.schema.fields if f.name not in ("content_a", "content_b")]
    more = [T.StructField(name, T.LongType()) for name in ("turn_no", *_FINGERPRINTS)]
    schema = T.StructType([*kept, *more, T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        now, number, a, b = object(), 0, 0, 0
        (base_a, base_b), mask = _BASES.tolist(), (1 << 64) - 1
        for batch in batches:
            out = []
            for conv_id, x, y in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content_a", "content_b"))):
                if conv_id != now:
                    now, number, a, b = conv_id, 0, 0, 0
                row = (number + 1, a, b, (a * base_a + x) & mask, (b * base_b + y) & mask)
                number, _, _, a, b = row
                out.append(row)
            found = np.array(out, np.uint64).reshape(-1, len(more)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(found[:, i]) for i in range(len(more))),
                 pa.array(np.full(len(batch), part, np.int32)), pa.array(np.arange(nth, nth + len(batch)))], names=schema.names)
            nth += len(batch)

    rows = staged(turns.orderBy("conv_id", *order, F.monotonically_increasing_id()).mapInArrow(run, schema), "turns")

    # What earlier partitions hold of the conversation that a partition starts with: one row for each partition.
    own = F.struct("nth", "conv_id", "turn_no", "said_a", "said_b")
    ends = rows.groupBy("part").agg(F.min(own).alias("first"), F.max(own).alias("last")).orderBy("part").collect()
    earlier: dict[int, tuple[int | None, int, np.ndarray]] = {}
    open_id, open_turns, open_said = object(), 0, np.zeros(2, np.uint64)
    for r in ends:
        if r["first"].conv_id == open_id:
            earlier[r.part] = (open_id, open_turns, open_said)
        last, said = r["last"], np.array([r["last"].said_a, r["last"].said_b], np.int64).view(np.uint64)
        if last.conv_id == open_id:
            open_turns, open_said = open_turns + last.turn_no, said + open_said * _powers(np.array([last.turn_no]))[:, 0]
        else:
            open_id, open_turns, open_said = last.conv_id, last.turn_no, said

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in (*kept, *more)]
        for batch in batches:
            columns = {f.name: batch.column(f.name).to_numpy(zero_copy_only=False).copy() for f in more}
            ids, parts = batch.column("conv_id"), batch.column("part").to_numpy()
            for part in set(parts.tolist()) & earlier.keys():
                conv_id, turns_before, said = earlier[part]
                same = ids.is_null() if conv_id is None else pc.fill_null(pc.equal(ids, conv_id), False)
                at = np.flatnonzero(same.to_numpy(zero_copy_only=False) & (parts == part))
                for names_of, exponents in ((_FINGERPRINTS[:2], columns["turn_no"][at] - 1), (_FINGERPRINTS[2:], columns["turn_no"][at])):
                    for name, carried in zip(names_of, (said[:, None] * _powers(exponents)).view(np.int64)):
                        columns[name][at] += carried
                columns["turn_no"][at] += turns_before
            yield pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else batch.column(c) for c in names], names=names)

    pair = lambda name: F.struct(F.col(f"{name}_a").alias("a"), F.col(f"{name}_b").alias("b")).alias(name)
    done = rows.mapInArrow(complete, T.StructType([*kept, *more]))
    return done.select(*[f"`{f.name}`" for f in kept], "turn_no", pair("before"), pair("said"))
