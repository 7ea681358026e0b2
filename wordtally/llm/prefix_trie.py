"""The trie of conversation openings, with what sharing each opening would save.

A node stands for a distinct sequence of first turns.  Totals of subtrees come
from an Euler tour: every node has an arc into it and one out of it, the tour
links each arc to the next one, list ranking gives all arcs their positions,
and a subtree's total is the difference of two prefix sums.  No step depends
on the depth of the trie or on how many children a node has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.staging import staged
from wordtally.llm.turns import numbered

# A linked list of at most so many links is walked by one task.
WALKED_LINKS = 100_000
# Positions whose running sums are made by one task.
SUMMED_POSITIONS = 1 << 17


def list_positions(links: DataFrame, walked_links: int = WALKED_LINKS) -> DataFrame:
    """``(arc, position)`` of every row of a linked list ``links (arc, next)``, from 0 at its head.

    In each round, an arc whose hash is below both neighbours' is taken out and its predecessor linked
    to its successor; about a third of the arcs go.  When few are left, one task
    walks them.  Then the arcs come back round by round, next to the
    predecessor that took them out.
    """
    place = lambda arc: F.xxhash64(F.lit(len(rounds)), arc)  # a new hash in every round
    now = links.select("arc", "next", F.lit(1).cast("long").alias("steps"))
    rounds = []
    while now.count() > walked_links:
        falls = F.col("next").isNotNull() & (place(F.col("next")) < place(F.col("arc")))
        before = now.where(falls).alias("u")
        after = now.where(~falls).alias("v")
        both = F.col("u.arc").isNotNull() & F.col("v.arc").isNotNull()
        step = before.join(after, F.col("u.next") == F.col("v.arc"), "full").select(
            F.coalesce("u.arc", "v.arc").alias("arc"),
            F.when(F.col("v.arc").isNotNull(), F.col("v.next")).otherwise(F.col("u.next")).alias("next"),
            (F.coalesce("u.steps", F.lit(0)) + F.coalesce("v.steps", F.lit(0))).alias("steps"),
            F.when(both, F.col("v.arc")).alias("out"), F.when(both, F.col("u.steps")).alias("out_steps"))
        rounds.append(staged(step, "shorter-list"))
        now = rounds[-1].select("arc", "next", "steps")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after: dict[int, tuple[int | None, int]] = {}
        for batch in batches:
            after.update((a, (n, s)) for a, n, s in zip(*(c.to_pylist() for c in batch.columns)))
        arc = next(iter(after.keys() - {n for n, _ in after.values()}), None)
        at, arcs, positions = 0, [], []
        while arc is not None:
            arcs.append(arc)
            positions.append(at)
            arc, steps = after[arc]
            at += steps
        yield pa.RecordBatch.from_arrays([pa.array(arcs, pa.int64()), pa.array(positions, pa.int64())], names=["arc", "position"])

    found = staged(now.repartition(1).mapInArrow(walk, "arc long, position long"), "positions")
    for step in reversed(rounds):
        back = found.join(step.select("arc", "out", "out_steps"), "arc").select(F.explode(F.array(
            F.struct("arc", "position"), F.struct(F.col("out").alias("arc"), (F.col("position") + F.col("out_steps")).alias("position")))).alias("x"))
        found = staged(back.select("x.*").where("arc is not null"), "positions")
    return found


def _running_sums(rows: DataFrame, *values: str) -> DataFrame:
    """``rows`` with the sums of ``values`` over all rows up to their ``position``, as ``<value>_so_far``."""
    rows = rows.withColumn("chunk", F.floor(F.col("position") / SUMMED_POSITIONS))
    within = Window.partitionBy("chunk").orderBy("position")
    # One row for each chunk.
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("chunk").agg(*[F.sum(v).alias(v) for v in values]).select(
        "chunk", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    summed = rows.select("*", *[F.sum(v).over(within).alias(f"{v}_within") for v in values]).join(chunks, "chunk")
    return summed.select(*[c for c in rows.columns if c != "chunk"], *[
        (F.col(f"{v}_within") + F.col(f"{v}_before")).alias(f"{v}_so_far") for v in values])


def _digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of each node's conversation ids, ascending and joined by commas."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        names = ["node", "ends_sha256"]
        for batch in batches:
            done = []
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                text = "" if conv_id is None else str(conv_id)
                if node == now:
                    sha.update(f",{text}".encode())
                    continue
                if sha:
                    done.append((now, sha.hexdigest()))
                now, sha = node, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([sha.hexdigest()])], names=names)

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node long, ends_sha256 string")


def _numbered_nodes(nodes: DataFrame) -> DataFrame:
    """``nodes`` with a number each, ``node``: the root's is 0, those of siblings follow each other."""
    at = staged(nodes.orderBy(F.asc_nulls_first("before"), "said").withColumn("at", F.monotonically_increasing_id()), "nodes")
    part = F.shiftright("at", 33)
    # One row for each partition of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = at.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_part"))
    return at.withColumn("part", part).join(parts, "part").withColumn(
        "node", F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before_part")).drop("at", "part", "before_part")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, walked_links: int = WALKED_LINKS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns (conv_id, turn, role, text)``.

    * ``conv_id``: the smallest conversation that starts with it; ``depth``: its number of turns
    * ``parent_conv_id``: the same of the sequence one turn shorter
    * ``n_convs``: conversations that start with it; ``n_children``: sequences one turn longer
    * ``n_leaves``, ``saved_words``: the sequences in its subtree that nothing continues, and the words saved
      when each turn in the subtree is read once for all conversations that share it
    * ``ends_sha256``: digest of the ids of the conversations that end with it, ascending, joined by commas

    The root has depth 0 and holds every conversation, also those in
    ``conversations (conv_id)`` that have no turns.  Turns are ordered by ``turn``, nulls
    first; equal numbers are ordered by a hash of role and text, and repeated rows are
    turns of their own.  Null roles and texts count as empty; rows without a
    ``conv_id`` form one conversation.  No conversations: no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")
    said = numbered(turns.select(
        F.col("conv_id").cast("long"), "turn", words.alias("words"), F.xxhash64(F.lit(1), role, text).alias("content_a"),
        F.xxhash64(F.lit(2), role, text).alias("content_b")), [F.asc_nulls_first("turn"), F.asc("content_a")])

    ends = said.groupBy("conv_id").agg(F.max(F.struct("turn_no", "said"))["said"].alias("said"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct().join(
            ends, F.col("id").eqNullSafe(F.col("conv_id")), "left_anti")
        ends = ends.unionByName(silent.select(F.col("id").alias("conv_id"), F.struct(
            F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("said")))
    ends = staged(ends, "conversation-ends")

    count = F.count(F.lit(1)).alias("n_convs")
    root = ends.agg(F.min("conv_id").alias("conv_id"), count).where("n_convs > 0").select(
        F.expr("named_struct('a', 0L, 'b', 0L)").alias("said"), F.expr("cast(null as struct<a: long, b: long>)").alias("before"),
        F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = _numbered_nodes(root.unionByName(said.groupBy("said").agg(
        F.min("before").alias("before"), F.min("turn_no").alias("depth"), F.min("conv_id").alias("conv_id"), count, F.min("words").alias("words"))))
    above = nodes.select(F.col("said").alias("before"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = staged(nodes.join(above, "before", "left"), "nodes-with-parents")

    children = nodes.where("parent is not null").groupBy("parent").agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    last = children.select(F.col("last_child").alias("node"), F.lit(True).alias("is_last"))
    tree = staged(nodes.join(children.drop("last_child").withColumnRenamed("parent", "node"), "node", "left").join(last, "node", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "first_child", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("is_last", F.lit(False)).alias("is_last"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "tree")

    # Node k has the arcs 2k into it and 2k + 1 out of it.
    into, out = 2 * F.col("node"), 2 * F.col("node") + 1
    after_out = F.when(F.col("is_last"), 2 * F.col("parent") + 1).when(F.col("parent").isNotNull(), into + 2)
    tour = tree.select(F.explode(F.array(
        F.struct(into.alias("arc"), F.coalesce(2 * F.col("first_child"), out).alias("next")),
        F.struct(out.alias("arc"), after_out.alias("next")))).alias("x")).select("x.*")
    entered = F.col("arc") % 2 == 0
    own = lambda value: F.when(entered, value).otherwise(0).cast("long")
    arcs = list_positions(tour, walked_links).withColumn("node", F.shiftright("arc", 1)).join(
        tree.select("node", "saved", (F.col("n_children") == 0).cast("long").alias("leaf")), "node").select(
        "node", "arc", "position", own(F.col("saved")).alias("saved"), own(F.col("leaf")).alias("leaf"))
    subtree = lambda v: F.sum(F.when(entered, F.col(v) - F.col(f"{v}_so_far")).otherwise(F.col(f"{v}_so_far")))
    totals = _running_sums(arcs, "saved", "leaf").groupBy("node").agg(subtree("leaf").alias("n_leaves"), subtree("saved").alias("saved_words"))

    digests = _digests(ends.join(nodes.select("said", "node"), "said").select("node", "conv_id"))
    return tree.join(totals, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
