"""Packs the many small files of the current corpus into few large ones.

Every pack holds at most ``most`` bytes and all packs but one hold at least
half of that.  Files are packed by running sums over their sizes, so no task
sees the whole listing:

* a file of half a pack or more gets a pack of its own;
* files between a quarter and half of one go in pairs;
* smaller files fill windows of three quarters of a pack, which they overrun
  by less than a quarter.  An odd file of the second kind opens the first window.

Only a file above ``most`` bytes is cut, at line ends, into stretches of about
three quarters of a pack; its last stretch is packed like a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.ranking import global_rank
from wordtally.plans.corpus import corpus_tables
from wordtally.session import checkpoint_root, scratch_path
from wordtally.sources.corpus import current_files
from wordtally.sources.slots import SlotTable

PACK_BYTES = 268_435_456
PACKS = "path string, byte_offset bigint, text string, pack int"


def _line_bytes() -> F.Column:
    return (F.octet_length("text") + 1).cast("long").alias("bytes")


def packs_of(units: DataFrame, most: int = PACK_BYTES) -> DataFrame:
    """``units (file_id, stretch, bytes)``, none above ``most`` bytes, with the number of their ``pack``."""
    kind = F.when(F.col("bytes") * 2 >= most, 0).when(F.col("bytes") * 4 > most, 1).otherwise(2)
    ranked = global_rank(units.withColumn("kind", kind), [F.col("kind"), F.col("file_id"), F.col("stretch")], "bytes").checkpoint(eager=True)
    own, halves = ranked.select(F.count_if(F.col("kind") == 0), F.count_if(F.col("kind") == 1)).first()
    paired = own + halves - halves % 2
    before = ranked.where(F.col("rank") <= paired).agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    start = F.col("running") - F.col("bytes") - before
    pack = F.when(F.col("rank") <= own, F.col("rank") - 1).when(
        F.col("rank") <= paired, own + F.floor((F.col("rank") - own - 1) / 2)).otherwise(
        own + (paired - own) // 2 + F.floor(start * 4 / (3 * most)))
    return ranked.select("file_id", "stretch", pack.cast("int").alias("pack"))


def packed_lines(files: DataFrame, lines: DataFrame, most: int = PACK_BYTES) -> DataFrame:
    """``(path, byte_offset, text, pack)``: every line of the current files once, text unchanged, with its pack.

    A line counts as the bytes of its text and one more; none may exceed a quarter of ``most``.
    """
    checkpoint_root(files.sparkSession)
    current = current_files(files).select("file_id", "path")
    # Sizes need no text, so copies are removed from small rows here.
    sizes = lines.select("file_id", "byte_offset", _line_bytes()).join(current.select("file_id"), "file_id", "left_semi")
    by_file = sizes.distinct().groupBy("file_id").agg(F.sum("bytes").alias("total")).checkpoint(eager=True)
    whole, large = by_file.where(F.col("total") <= most), by_file.where(F.col("total") > most).select("file_id")

    # Lines of large files, with the bytes before each one in all of them and then in its own file.
    placed = global_rank(sizes.join(large, "file_id").distinct(), [F.col("file_id"), F.col("byte_offset")], "bytes").select(
        "file_id", "byte_offset", "bytes", (F.col("running") - F.col("bytes")).alias("start"))
    firsts = placed.groupBy("file_id").agg(F.min("start").alias("first"))
    stretches = placed.join(firsts, "file_id").select(
        "file_id", "byte_offset", "bytes", F.floor((F.col("start") - F.col("first")) * 4 / (3 * most)).alias("stretch")).checkpoint(eager=True)

    units = whole.select("file_id", F.lit(0).cast("long").alias("stretch"), F.col("total").alias("bytes")).unionByName(
        stretches.groupBy("file_id", "stretch").agg(F.sum("bytes").alias("bytes")))
    # As a stored table its size is known, so a listing that fits is broadcast and the text is shuffled only once, by pack.
    path = scratch_path(files.sparkSession, "pack-numbers")
    packs_of(units, most).join(current, "file_id").join(
        by_file.select("file_id", (F.col("total") > most).alias("large")), "file_id").write.parquet(path)
    packs = files.sparkSession.read.parquet(path)
    text = lines.select("file_id", "byte_offset", "text")
    of_whole = text.join(packs.where("not large"), "file_id")
    # Only the text of large files is shuffled to meet its stretches.
    of_large = text.join(packs.where("large").select("file_id"), "file_id", "left_semi").join(
        stretches.select("file_id", "byte_offset", "stretch"), ["file_id", "byte_offset"]).join(packs.where("large"), ["file_id", "stretch"])
    columns = ["path", "byte_offset", "text", "pack"]
    # Copies of a line share its pack, so they are removed where the pack is put together.
    return of_whole.select(*columns).unionByName(of_large.select(*columns)).repartition("pack").distinct()


def compact_files(spark: SparkSession, files: DataFrame, lines: DataFrame, table_dir: str, most: int = PACK_BYTES) -> DataFrame:
    """Writes the packs below ``table_dir``, one Parquet file each, replacing earlier ones in one step; returns them as stored."""
    store = SlotTable(spark, table_dir)
    packs = packed_lines(files, lines, most).sortWithinPartitions("pack", "path", "byte_offset")
    store.show_parts(packs=store.write_part(packs, "pack"))
    return store.part("packs", PACKS)


def small_file_compaction_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None, most: int = PACK_BYTES) -> DataFrame:
    """Pack the current corpus and list, from the packs, where each file went: ``(path, packs, lines, bytes)``."""
    stored = compact_files(spark, *corpus_tables(spark, tables_dir), table_dir or scratch_path(spark, "packs"), most)
    return stored.select("path", "pack", _line_bytes()).groupBy("path").agg(
        F.sort_array(F.collect_set("pack")).alias("packs"), F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
