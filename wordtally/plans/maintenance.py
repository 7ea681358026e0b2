"""Jobs that maintain stored tables: incremental counts, per-path upserts, merges and ingests.

Every job writes Parquet tables under an output folder (a fresh folder under
the checkpoint folder when none is given) and returns its main table as read
back from storage.  Batches that must survive a stop are written to a
temporary folder first and published by a single rename, so a batch is
either wholly visible or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import is_hidden_name
from wordtally.functions.time import utc_date
from wordtally.operators import counts as C
from wordtally.operators import run_inputs as I
from wordtally.operators import runs as U
from wordtally.operators.postings import line_postings
from wordtally.plans.corpus import corpus_lines_of, corpus_tables
from wordtally.plans.runs import MERGED_RUN_COUNTS_SQL, TYPED_RUN_REPORTS_SQL
from wordtally.plans.sql import CURRENT_FILES, clean_token_list, current_tokens
from wordtally.session import checkpoint_root, scratch_path
from wordtally.sources.corpus import clean_line_text, current_files, latest_version, unique_lines
from wordtally.sources.slots import SLOTS, SlotTable, slot_of
from wordtally.sources.tables import read_table, stored

BATCH_PERIODS = ("day", "week", "month")


# --- storage helpers ------------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _publish(spark: SparkSession, tmp: str, final: str) -> None:
    """Make a fully written folder visible under its final name in one rename."""
    fs, src, jvm = _fs(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {tmp} as {final}")


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or scratch_path(spark, purpose)


def visible_versions(files: DataFrame) -> DataFrame:
    """Listed file versions with visible names (what a folder reader can see)."""
    return files.where(~is_hidden_name("file_name"))


def _newer(a_time: str, a_id: str, b_time: str, b_id: str) -> F.Column:
    """Version a is newer than version b (later modified_at, then larger file_id); b may be null."""
    return F.col(b_id).isNull() | (F.col(a_time) > F.col(b_time)) | (
        (F.col(a_time) == F.col(b_time)) & (F.col(a_id) > F.col(b_id))
    )


def _period_start(ts: str, period: str) -> F.Column:
    if period not in BATCH_PERIODS:
        raise ValueError(f"period must be one of {BATCH_PERIODS}")
    return F.date_trunc(period, utc_date(ts).cast("timestamp")).cast("date")


def file_word_counts(lines: DataFrame, versions: DataFrame, keep: list[str]) -> DataFrame:
    """Strip counts per version in ``versions`` (which has ``file_id`` and ``keep`` columns)."""
    # Stored, so that Spark knows how small the list is and sends it to the lines, not the lines to it.
    listed = stored(versions.select(*dict.fromkeys(["file_id", *keep])), "listed-versions")
    # Only the lines of these files are shuffled to remove copies.
    own = lines.select("file_id", "byte_offset", "text").join(listed, "file_id", "left_semi")
    return C.word_count(unique_lines(own).join(listed, "file_id"), mode="strip", by=keep)


# --- incremental counts ---------------------------------------------------------------------------

def incremental_word_counts(spark: SparkSession, files: DataFrame, lines: DataFrame, state_dir: str,
                            period: str = "day", max_batches: int | None = None) -> DataFrame:
    """Bring stored strip counts up to date with the file versions that no earlier batch has seen.

    Versions are taken in batches by the UTC ``period`` of their
    ``modified_at``; one that lands in a period already processed makes a new
    batch of its own.  Each batch is one snapshot folder ``batch-<n>-<period start>``
    holding ``counts`` (word, cnt), ``applied`` (path, file_id, modified_at, the
    version counted for each path) and ``seen`` (the file_id of every version
    looked at), published atomically.  A newer version of a path adds its
    counts and subtracts those of the version it replaces, and an older one
    arriving late changes nothing.  ``max_batches`` stops early (as a stop would);
    calling again continues.  Returns the stored counts (word, cnt > 0).
    """
    batches = sorted(n for n in _list_names(spark, state_dir) if n.startswith("batch-"))
    last = batches[-1] if batches else None
    visible = visible_versions(files).withColumn("period", _period_start("modified_at", period))
    pending = visible
    if last:
        pending = pending.join(spark.read.parquet(f"{state_dir}/{last}/seen"), "file_id", "left_anti")
    # One value per pending period: a short list of batch boundaries.
    todo = [r["period"] for r in pending.select("period").distinct().orderBy("period").collect()]
    if max_batches is not None:
        todo = todo[:max_batches]

    seq = int(last.split("-")[1]) if last else 0
    for start in todo:
        prev = f"{state_dir}/{last}" if last else None
        applied = (spark.read.parquet(f"{prev}/applied") if prev
                   else spark.createDataFrame([], "path string, file_id bigint, modified_at timestamp"))
        seen = spark.read.parquet(f"{prev}/seen") if prev else spark.createDataFrame([], "file_id bigint")
        counts = spark.read.parquet(f"{prev}/counts") if prev else spark.createDataFrame([], "word string, cnt bigint")
        landed = visible.where(F.col("period").eqNullSafe(F.lit(start))).join(seen, "file_id", "left_anti")
        in_batch = latest_version(landed)
        cand = in_batch.select("path", "file_id", "modified_at").join(
            applied.select("path", F.col("file_id").alias("old_id"), F.col("modified_at").alias("old_at")),
            "path", "left")
        winners = cand.where(_newer("modified_at", "file_id", "old_at", "old_id"))
        added = file_word_counts(lines, winners, [])
        replaced = winners.where(F.col("old_id").isNotNull()).select(F.col("old_id").alias("file_id"))
        removed = file_word_counts(lines, replaced, []).select("word", (-F.col("cnt")).alias("cnt"))
        new_counts = (
            counts.unionByName(added).unionByName(removed)
            .groupBy("word").agg(F.sum("cnt").alias("cnt")).where(F.col("cnt") > 0)
        )
        new_applied = applied.join(winners.select("path"), "path", "left_anti").unionByName(
            winners.select("path", "file_id", "modified_at"))
        seq += 1
        name = f"batch-{seq:06d}-{start.isoformat() if start else 'undated'}"
        tmp = f"{state_dir}/_tmp-{uuid.uuid4().hex}"
        new_counts.write.mode("overwrite").parquet(f"{tmp}/counts")
        new_applied.write.mode("overwrite").parquet(f"{tmp}/applied")
        seen.unionByName(landed.select("file_id")).write.mode("overwrite").parquet(f"{tmp}/seen")
        _publish(spark, tmp, f"{state_dir}/{name}")
        last = name
    if last is None:
        return spark.createDataFrame([], "word string, cnt bigint")
    return spark.read.parquet(f"{state_dir}/{last}/counts")


def incremental_word_count_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               period: str = "month", max_batches: int | None = None) -> DataFrame:
    """Incremental strip counts of the listed corpus, stored under ``state_dir``."""
    files, lines = corpus_tables(spark, tables_dir)
    return incremental_word_counts(spark, files, lines, _out(spark, state_dir, "incremental"), period, max_batches)


# --- per-path upsert ------------------------------------------------------------------------------

def upsert_file_versions(spark: SparkSession, versions: DataFrame, lines: DataFrame, table_dir: str,
                         slots: int = SLOTS) -> None:
    """Apply a batch of file versions to the per-path word-count table under ``table_dir``.

    The table (path, word, file_id, cnt) is split into slots by a hash of the
    path and only the slots of changed paths are rewritten, so a batch costs
    what it touches.  A path whose new version has no tokens loses its rows.
    ``versions`` (path, file_id, modified_at) holds the version stored per path; a
    batch version replaces it only when newer.  Counts and versions change together or not at all.
    """
    checkpoint_root(spark)
    store = SlotTable(spark, table_dir)
    slots = store.slot_count(slots)
    incoming = latest_version(visible_versions(versions)).select("path", "file_id", "modified_at")
    known = store.part("versions")
    if known is None:
        known = spark.createDataFrame([], "path string, file_id bigint, modified_at timestamp")
    cand = incoming.join(known.select("path", F.col("file_id").alias("old_id"),
                                      F.col("modified_at").alias("old_at")), "path", "left")
    # Stored, so that Spark knows how short the list is and sends it to the rows of the table, not these rows to it.
    winners = stored(cand.where(_newer("modified_at", "file_id", "old_at", "old_id")).select(
        "path", "file_id", "modified_at", slot_of(["path"], slots).alias("slot")), "newer-versions")
    touched = [r.slot for r in winners.select("slot").distinct().collect()]  # at most ``slots`` numbers
    if not touched:
        return
    # Words are counted by file alone; paths are added to the counts.
    counts = file_word_counts(lines, winners.select("file_id").distinct(), ["file_id"])
    rows = counts.join(winners, "file_id").select("path", "word", "file_id", "cnt", "slot")
    old = store.read(touched)
    if old is not None:
        rows = rows.unionByName(old.join(winners.select("path"), "path", "left_anti").withColumn("slot", slot_of(["path"], slots)))
    new_versions = known.join(winners.select("path"), "path", "left_anti").unionByName(
        winners.select("path", "file_id", "modified_at"))
    store.replace(rows, touched, slots, {"versions": new_versions})


def file_version_upsert_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                            period: str = "month") -> DataFrame:
    """Apply the listed file versions period by period; return the per-path table (path, word, file_id, cnt)."""
    files, lines = corpus_tables(spark, tables_dir)
    dst = _out(spark, table_dir, "upsert")
    dated = files.withColumn("period", _period_start("modified_at", period))
    for start in [r["period"] for r in dated.select("period").distinct().orderBy("period").collect()]:
        upsert_file_versions(spark, dated.where(F.col("period").eqNullSafe(F.lit(start))), lines, dst)
    stored = SlotTable(spark, dst).read()
    if stored is None:
        return spark.createDataFrame([], "path string, word string, file_id bigint, cnt bigint")
    return stored.select("path", "word", "file_id", "cnt")


# --- merges and ingests ---------------------------------------------------------------------------

def merge_run_outputs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge stored run outputs into totals per tokenizer and word, quarantining malformed lines.

    Writes ``merged`` (tokenizer, word, cnt, runs) and ``quarantine``
    (run_id, part_name, line_no, reason, line) of the outputs that are still
    in place from successful runs; returns ``merged`` as stored.
    """
    dst = _out(spark, out_dir, "merged-runs")
    runs = read_table(spark, tables_dir, "count_runs")
    outputs = read_table(spark, tables_dir, "count_output_lines", "run_id", "part_name", "line_no", "line")
    live = U.current_outputs(runs).select("run_id")
    U.malformed_output_lines(outputs.join(live, "run_id", "left_semi")).write.mode("overwrite").parquet(
        f"{dst}/quarantine")
    U.merged_output_counts(runs, outputs).write.mode("overwrite").parquet(f"{dst}/merged")
    return spark.read.parquet(f"{dst}/merged")


def run_report_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse earlier runs' report files into one typed row per run.

    Writes ``reports`` (typed) and ``quarantine`` (lines that are not
    metric<TAB>value); returns ``reports`` as stored.
    """
    dst = _out(spark, out_dir, "reports")
    runs = read_table(spark, tables_dir, "count_runs")
    lines = read_table(spark, tables_dir, "run_reports", "run_id", "report_name", "line_no", "line")
    U.malformed_report_lines(lines).withColumn("reason", F.lit("not_metric_value")).write.mode("overwrite").parquet(
        f"{dst}/quarantine")
    U.typed_reports(runs, lines).write.mode("overwrite").parquet(f"{dst}/reports")
    return spark.read.parquet(f"{dst}/reports")


# Reasons a stored corpus line is kept out of the clean table, most basic first.
INGEST_REASONS = ("unknown_file", "hidden_file", "superseded_version", "duplicate")


def corpus_ingest_validation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every stored line with ``reason`` (null for a clean line) and its cleaned text.

    A clean line belongs to a current file and is the first stored copy of its
    (file_id, byte_offset); text loses a leading U+FEFF at offset 0 and one
    trailing CR, nothing else.
    """
    cur = current_files(files).select("file_id", F.lit(True).alias("is_current"))
    listing = files.select("file_id", "path", is_hidden_name("file_name").alias("hidden")).join(cur, "file_id", "left")
    copy_no = F.row_number().over(Window.partitionBy("file_id", "byte_offset").orderBy("line_no"))
    numbered = lines.withColumn("copy_no", copy_no)
    joined = numbered.join(listing, "file_id", "left")
    reason = (
        F.when(F.col("path").isNull(), "unknown_file")
        .when(F.col("hidden"), "hidden_file")
        .when(F.col("is_current").isNull(), "superseded_version")
        .when(F.col("copy_no") > 1, "duplicate")
    )
    return joined.select("file_id", "byte_offset", "line_no", "path", reason.alias("reason"),
                         clean_line_text("text", "byte_offset").alias("text"), F.col("text").alias("raw_text"))


def corpus_ingest_validation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate stored corpus lines into a clean line table of current files.

    Writes ``clean`` (path, line_no, text), ``quarantine`` (file_id,
    byte_offset, line_no, reason, raw text) and ``reasons`` (reason, rows);
    returns ``clean`` as stored.
    """
    dst = _out(spark, out_dir, "ingest")
    checkpoint_root(spark)
    files, lines = corpus_tables(spark, tables_dir)
    checked = corpus_ingest_validation(files, lines).checkpoint(eager=True)
    checked.where(F.col("reason").isNull()).select("path", "line_no", "text").write.mode("overwrite").parquet(
        f"{dst}/clean")
    checked.where(F.col("reason").isNotNull()).select(
        "file_id", "byte_offset", "line_no", "reason", F.col("raw_text").alias("text")
    ).write.mode("overwrite").parquet(f"{dst}/quarantine")
    checked.groupBy(F.coalesce("reason", F.lit("clean")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{dst}/reasons")
    return spark.read.parquet(f"{dst}/clean")


CORPUS_ROOT = "/data/corpus"


def stale_output_rerun_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                           corpus_root: str = CORPUS_ROOT) -> DataFrame:
    """Plan which stored outputs to count again, because the files below their input folder changed.

    Replaces the table ``plan`` under ``table_dir`` as a whole and returns it as stored.
    """
    files = read_table(spark, tables_dir, "corpus_files", "file_id", "path", "file_name", "byte_size", "modified_at")
    store = SlotTable(spark, _out(spark, table_dir, "rerun-plan"))
    store.replace_part("plan", I.stale_outputs(
        read_table(spark, tables_dir, "count_runs"), read_table(spark, tables_dir, "run_input_files"), files, corpus_root))
    return store.part("plan")


# --- search index ---------------------------------------------------------------------------------

def inverted_index_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the positional search index of the current corpus: ``(word, path, byte_offset, positions)``.

    Entries are range-partitioned and sorted by word, path and offset: a very
    frequent word spreads over several files, and a filter on ``word`` reads only the
    row groups whose value range holds it.  The number of tokens of each file is
    stored with it, for :func:`wordtally.plans.search.search_phrases`.  The new index replaces an earlier one
    under ``table_dir`` in one step; a search goes on with the old one until then.
    """
    order = ("word", "path", "byte_offset")
    # Stored first: all entries are read twice, to choose the ranges and to sort them.
    entries = stored(line_postings(corpus_lines_of(spark, tables_dir, "path"), ["path", "byte_offset"]), "postings")
    store = SlotTable(spark, _out(spark, table_dir, "search-index"))
    index = store.write_part(entries.repartitionByRange(*order).sortWithinPartitions(*order))
    lengths = store.unseen_part(index).groupBy("path").agg(F.sum(F.size("positions")).alias("tokens"))
    store.show_parts(index=index, lengths=store.write_part(lengths))
    return store.part("index")


INVERTED_INDEX_SQL = f"""WITH {CURRENT_FILES},
w AS (SELECT path, byte_offset, {clean_token_list('text', 'strip')} AS ws FROM current_lines),
t AS (SELECT path, byte_offset, unnest(ws) AS word, generate_subscripts(ws, 1)::INT AS place FROM w)
SELECT word, path, byte_offset, list(place ORDER BY place) AS positions FROM t GROUP BY ALL"""

STALE_OUTPUT_RERUN_SQL = f"""WITH {CURRENT_FILES},
latest AS (SELECT DISTINCT ON (output_path) * FROM count_runs ORDER BY output_path, started_at DESC, run_id DESC),
o AS (SELECT output_path, run_id, input_path, status FROM latest WHERE starts_with(input_path, '{CORPUS_ROOT}/')),
was AS (SELECT DISTINCT ON (run_id, path) run_id, path, byte_size, modified_at FROM run_input_files),
a AS (SELECT o.run_id, was.path, was.byte_size, was.modified_at FROM o JOIN was USING (run_id)),
b AS (SELECT o.run_id, f.path, f.byte_size, f.modified_at FROM o JOIN current_files f ON starts_with(f.path, o.input_path || '/')),
d AS (SELECT coalesce(a.run_id, b.run_id) AS run_id, count(*) FILTER (WHERE a.path IS NULL) AS added,
             count(*) FILTER (WHERE b.path IS NULL) AS removed,
             count(*) FILTER (WHERE a.byte_size <> b.byte_size OR a.modified_at <> b.modified_at) AS changed
      FROM a FULL JOIN b ON a.run_id = b.run_id AND a.path = b.path GROUP BY 1)
SELECT output_path, run_id, input_path, status, coalesce(added, 0)::BIGINT AS added, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(changed, 0)::BIGINT AS changed,
       status <> 'RUNNING' AND (status <> 'SUCCEEDED' OR coalesce(added + removed + changed, 0) > 0) AS rerun
FROM o LEFT JOIN d USING (run_id)"""

INCREMENTAL_WORD_COUNT_SQL = f"""WITH {current_tokens('strip')}
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""

FILE_VERSION_UPSERT_SQL = f"""WITH {current_tokens('strip')}
SELECT path, word, file_id, count(*)::BIGINT AS cnt FROM tokens GROUP BY path, word, file_id"""

MERGE_RUN_OUTPUTS_SQL = MERGED_RUN_COUNTS_SQL

RUN_REPORT_INGEST_SQL = TYPED_RUN_REPORTS_SQL

CORPUS_INGEST_VALIDATION_SQL = f"""WITH {CURRENT_FILES}
SELECT path, line_no,
       regexp_replace(CASE WHEN byte_offset = 0 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END,
                      '\\r$', '') AS text
FROM current_lines"""
