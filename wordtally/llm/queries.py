"""The operators applied to a folder of input tables.

Each function takes a session and the folder and returns a DataFrame over all
rows of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import (decontamination, language_id, line_dedup, packing, pii, quality_model, quality_rules, ranked_search, simhash,
                           token_files, warc)
from wordtally.session import scratch_path
from wordtally.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without later repeats of passages of 50 words or more: ``(doc_id, text, lines_removed)``."""
    return line_dedup.without_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1,024 tokens."""
    return packing.packed(packing.token_pieces(read_table(spark, tables_dir, "documents", "doc_id", "text")))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.select("key.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict on each document."""
    judged = quality_rules.with_verdicts(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"), keep_text=False)
    return judged.select("row.doc_id", *[f"counts.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.with_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                                          read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.with_personal_data(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "row.doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def _fold(folds: int):
    """A document's fold, from the checksum of its id; without an id, fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality; a fifth of the documents is held out from learning."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").where(_fold(5) != 0)
    found = quality_model.scored(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                                 labels.select("doc_id", F.col("quality").alias("label")))
    return found.select("row.doc_id", "score").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    segments, langs = language_id.labelled_segments(docs.where(_fold(4) != 2))
    found = language_id.with_language(docs.drop("lang"), language_id.train(segments, langs) if segments else None)
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives, normalised, and read back record by record."""
    raw, clean = scratch_path(spark, "archives"), scratch_path(spark, "archives-by-record")
    warc.write_archives(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), raw)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.read_records(warc.normalise(spark, raw, clean)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as files of packed token ids and read back: place, length and checksum of each."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents", "doc_id", "text"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return ranked_search.ranked(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                                read_table(spark, tables_dir, "benchmark", "item_id", "text"))
