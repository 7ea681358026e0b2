"""Queries over earlier counting runs: ``count_runs``, ``count_output_lines``, ``run_reports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import run_inputs as I
from wordtally.operators import runs as U
from wordtally.operators import stats as S
from wordtally.plans.sql import bucket_of, token_list
from wordtally.sources.tables import read_table


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "count_runs")


def _outputs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "count_output_lines", "run_id", "part_name", "line_no", "line")


def _reports(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "run_reports", "run_id", "report_name", "line_no", "line")


# DuckDB fragments: output lines once each, cut at TAB, with a validity reason.
_CLASSIFIED = r"""
ol AS (SELECT DISTINCT ON (run_id, part_name, line_no) run_id, part_name, line_no, line FROM count_output_lines),
cl AS (SELECT *, string_split(line, chr(9)) AS fs FROM ol),
classified AS (
  SELECT run_id, part_name, line_no, line, fs[1] AS word, TRY_CAST(fs[2] AS BIGINT) AS cnt,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(fs) < 2 THEN 'no_tab'
         WHEN len(fs) > 2 THEN 'extra_field'
         WHEN NOT regexp_full_match(fs[1], '[a-z0-9]+') THEN 'bad_word'
         WHEN regexp_full_match(fs[2], '-[0-9]+') THEN 'negative'
         WHEN NOT regexp_full_match(fs[2], '[0-9]+') OR TRY_CAST(fs[2] AS BIGINT) IS NULL THEN 'bad_count'
         WHEN TRY_CAST(fs[2] AS BIGINT) = 0 THEN 'zero' END AS reason
  FROM cl),
valid AS (SELECT run_id, part_name, line_no, word, cnt FROM classified WHERE reason IS NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY output_path ORDER BY started_at DESC, run_id DESC) AS rn,
                          count(*) OVER (PARTITION BY output_path) AS path_runs FROM count_runs) WHERE rn = 1)"""

_REPORTS = r"""
rl AS (SELECT DISTINCT ON (run_id, report_name, line_no) run_id, report_name, line_no, line FROM run_reports),
rf AS (SELECT run_id, line_no, regexp_extract(line, '^([^\t]+)\t([^\t]*)$', 1) AS metric,
              regexp_extract(line, '^([^\t]+)\t([^\t]*)$', 2) AS value
       FROM rl),
rp AS (SELECT run_id,
         arg_min(value, line_no) FILTER (WHERE metric = 'processing_time') AS pt,
         arg_min(value, line_no) FILTER (WHERE metric = 'total_processing_time') AS tpt,
         arg_min(value, line_no) FILTER (WHERE metric = 'total_words') AS tw,
         arg_min(value, line_no) FILTER (WHERE metric = 'unique_words') AS uw,
         arg_min(value, line_no) FILTER (WHERE metric = 'output_records') AS orc,
         arg_min(value, line_no) FILTER (WHERE metric = 'total_lines') AS tl,
         arg_min(value, line_no) FILTER (WHERE metric = 'total_lines_processed') AS tlp,
         arg_min(value, line_no) FILTER (WHERE metric = 'combiner_input_records') AS cir,
         arg_min(value, line_no) FILTER (WHERE metric = 'combiner_output_records') AS cor,
         arg_min(value, line_no) FILTER (WHERE metric = 'combiner_reduction_ratio') AS crr,
         bool_or(metric = 'total_words') AS has_tw
       FROM rf GROUP BY run_id)"""


def _int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def output_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed stored output line with the first reason it fails."""
    return U.malformed_output_lines(_outputs(spark, tables_dir))


OUTPUT_LINE_VALIDATION_SQL = f"""WITH {_CLASSIFIED}
SELECT run_id, part_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""


def latest_output_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run's output each output folder holds now, and whether it is usable."""
    return U.output_holdings(_runs(spark, tables_dir), _outputs(spark, tables_dir))


LATEST_OUTPUT_PER_PATH_SQL = f"""WITH {_CLASSIFIED},
pr AS (SELECT run_id, count(DISTINCT part_name) AS pf, count(*) FILTER (WHERE reason IS NULL) AS vl FROM classified GROUP BY 1)
SELECT l.output_path, l.run_id, l.status, l.path_runs::BIGINT AS runs, l.status = 'SUCCEEDED' AS usable,
       coalesce(pr.pf, 0)::BIGINT AS part_files, coalesce(pr.vl, 0)::BIGINT AS valid_lines
FROM latest l LEFT JOIN pr USING (run_id)"""


def merged_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per tokenizer and word over the outputs still in place from successful runs."""
    return U.merged_output_counts(_runs(spark, tables_dir), _outputs(spark, tables_dir))


MERGED_RUN_COUNTS_SQL = f"""WITH {_CLASSIFIED}
SELECT l.tokenizer, v.word, sum(v.cnt)::BIGINT AS cnt, count(DISTINCT v.run_id)::BIGINT AS runs
FROM valid v JOIN latest l USING (run_id) WHERE l.status = 'SUCCEEDED' GROUP BY 1, 2"""


def merged_counts_bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabet-bucket load of the merged strip totals of stored outputs."""
    merged = merged_run_counts(spark, tables_dir).where(F.col("tokenizer") == "strip").select("word", "cnt")
    return S.bucket_stats(merged)


MERGED_COUNTS_BUCKET_STATS_SQL = f"""WITH m AS ({MERGED_RUN_COUNTS_SQL}),
b AS (SELECT {bucket_of('word')} AS bucket, sum(cnt) AS records, count(*) AS unique_words FROM m
      WHERE tokenizer = 'strip' GROUP BY 1)
SELECT r.bucket::INT AS bucket, coalesce(b.records, 0)::BIGINT AS records, coalesce(b.unique_words, 0)::BIGINT AS unique_words
FROM range(4) r(bucket) LEFT JOIN b ON b.bucket = r.bucket"""


def run_vocabulary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words added, removed and kept between successive successful runs on one folder."""
    return U.vocabulary_diff(_runs(spark, tables_dir), _outputs(spark, tables_dir))


RUN_VOCABULARY_DIFF_SQL = f"""WITH {_CLASSIFIED},
ok AS (SELECT run_id, output_path, lag(run_id) OVER (PARTITION BY output_path ORDER BY started_at, run_id) AS prev
       FROM count_runs WHERE status = 'SUCCEEDED'),
v AS (SELECT DISTINCT run_id, word FROM valid)
SELECT o.output_path, o.run_id, o.prev AS prev_run_id,
  (SELECT count(*) FROM v a WHERE a.run_id = o.run_id AND a.word NOT IN (SELECT word FROM v b WHERE b.run_id = o.prev))::BIGINT AS added,
  (SELECT count(*) FROM v b WHERE b.run_id = o.prev AND b.word NOT IN (SELECT word FROM v a WHERE a.run_id = o.run_id))::BIGINT AS removed,
  (SELECT count(*) FROM v a WHERE a.run_id = o.run_id AND a.word IN (SELECT word FROM v b WHERE b.run_id = o.prev))::BIGINT AS kept
FROM ok o WHERE o.prev IS NOT NULL"""


def wrapped_count_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts that wrapped below zero in 32 bits, with their recovered values."""
    return U.wrapped_counts(_outputs(spark, tables_dir))


WRAPPED_COUNT_RECOVERY_SQL = f"""WITH {_CLASSIFIED}
SELECT run_id, part_name, line_no, fs[1] AS word, TRY_CAST(fs[2] AS BIGINT) AS stored,
       TRY_CAST(fs[2] AS BIGINT) + 4294967296 AS recovered
FROM cl WHERE len(fs) = 2 AND regexp_full_match(fs[1], '[a-z0-9]+') AND regexp_full_match(fs[2], '-[0-9]+')
  AND TRY_CAST(fs[2] AS BIGINT) >= -2147483648"""


def typed_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per run with a report line, figures as written."""
    return U.typed_reports(_runs(spark, tables_dir), _reports(spark, tables_dir))


TYPED_RUN_REPORTS_SQL = f"""WITH {_REPORTS}
SELECT rp.run_id, r.job, coalesce({_int('pt')}, {_int('tpt')}) AS processing_ms, {_int('tw')} AS total_words,
       CASE WHEN r.job = 'sharded' THEN {_int('orc')} ELSE {_int('uw')} END AS unique_words,
       coalesce({_int('tl')}, {_int('tlp')}) AS total_lines, {_int('cir')} AS combiner_input_records,
       {_int('cor')} AS combiner_output_records,
       CASE WHEN regexp_full_match(regexp_replace(crr, '%$', ''), '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(regexp_replace(crr, '%$', '') AS DOUBLE) END AS reduction_pct
FROM rp LEFT JOIN count_runs r USING (run_id)"""


def run_throughput_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per second of successful runs by job and reducer count."""
    return U.throughput_summary(_runs(spark, tables_dir), _reports(spark, tables_dir))


RUN_THROUGHPUT_SUMMARY_SQL = f"""WITH {_REPORTS},
x AS (SELECT r.job, r.reducers, coalesce({_int('pt')}, {_int('tpt')}) AS ms, {_int('tw')} AS words
      FROM rp JOIN count_runs r USING (run_id) WHERE r.status = 'SUCCEEDED')
SELECT job, reducers, count(*)::BIGINT AS runs, sum(words)::BIGINT AS total_words, sum(ms)::BIGINT AS total_ms,
       sum(words)::DOUBLE / sum(ms) * 1000 AS words_per_sec, max(ms)::BIGINT AS max_ms
FROM x WHERE ms IS NOT NULL AND words IS NOT NULL AND ms > 0 GROUP BY 1, 2"""


def report_vs_output_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported totals of each successful run against the totals of its stored output."""
    return U.report_vs_output(_runs(spark, tables_dir), _outputs(spark, tables_dir), _reports(spark, tables_dir))


REPORT_VS_OUTPUT_CHECK_SQL = f"""WITH {_CLASSIFIED}, {_REPORTS},
po AS (SELECT run_id, sum(cnt) AS ow, count(DISTINCT word) AS ou FROM valid GROUP BY 1),
x AS (SELECT rp.run_id, {_int('tw')} AS reported_words, coalesce(po.ow, 0)::BIGINT AS output_words,
             CASE WHEN r.job = 'sharded' THEN {_int('orc')} ELSE {_int('uw')} END AS reported_unique,
             coalesce(po.ou, 0)::BIGINT AS output_unique
      FROM rp JOIN count_runs r USING (run_id) LEFT JOIN po USING (run_id)
      WHERE r.status = 'SUCCEEDED' AND rp.has_tw)
SELECT *, reported_words = output_words AS words_match, reported_unique = output_unique AS unique_match FROM x"""


def run_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per UTC start day, job and status, with durations of finished runs."""
    return U.status_daily(_runs(spark, tables_dir))


RUN_STATUS_DAILY_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, job, status, count(*)::BIGINT AS runs,
       count(finished_at)::BIGINT AS finished,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS avg_duration_s,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS max_duration_s
FROM count_runs GROUP BY 1, 2, 3"""


def _inputs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "run_input_files", "run_id", "path", "byte_size", "modified_at")


def run_input_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file versions that each earlier run actually read."""
    files = read_table(spark, tables_dir, "corpus_files", "file_id", "path", "byte_size", "modified_at")
    return I.input_versions(_inputs(spark, tables_dir), files)


_READ = """opened AS (SELECT DISTINCT ON (run_id, path) * FROM run_input_files),
listing AS (SELECT o.run_id, o.path, max(f.file_id) AS file_id, o.byte_size, o.modified_at
            FROM opened o LEFT JOIN corpus_files f ON f.path = o.path AND f.byte_size = o.byte_size
             AND f.modified_at = o.modified_at GROUP BY ALL)"""

RUN_INPUT_LISTING_SQL = f"WITH {_READ} SELECT run_id, path, file_id, byte_size, modified_at FROM listing"


def run_recount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful run's stored output against a recount of the file versions it read."""
    files = read_table(spark, tables_dir, "corpus_files", "file_id", "path", "byte_size", "modified_at")
    lines = read_table(spark, tables_dir, "corpus_lines")
    return I.recount_check(_runs(spark, tables_dir), _inputs(spark, tables_dir), files, lines, _outputs(spark, tables_dir))


RUN_RECOUNT_CHECK_SQL = f"""WITH {_CLASSIFIED}, {_READ},
ok AS (SELECT run_id, tokenizer FROM count_runs WHERE status = 'SUCCEEDED'),
rd AS (SELECT run_id, tokenizer, file_id FROM listing JOIN ok USING (run_id)),
lf AS (SELECT run_id, count(*) AS lost FROM rd WHERE file_id IS NULL GROUP BY 1),
ln AS (SELECT DISTINCT ON (file_id, byte_offset) file_id, byte_offset, text FROM corpus_lines),
tk AS (SELECT * FROM (SELECT rd.run_id, unnest(CASE WHEN rd.tokenizer = 'split' THEN {token_list('ln.text', 'split')}
                                                    ELSE {token_list('ln.text', 'strip')} END) AS word
                      FROM rd JOIN ln USING (file_id)) WHERE word <> ''),
ex AS (SELECT run_id, word, count(*) AS expected FROM tk GROUP BY 1, 2),
st AS (SELECT v.run_id, v.word, sum(v.cnt) AS stored FROM valid v JOIN ok USING (run_id) GROUP BY 1, 2),
bo AS (SELECT coalesce(ex.run_id, st.run_id) AS run_id, ex.expected, st.stored
       FROM ex FULL OUTER JOIN st ON ex.run_id = st.run_id AND ex.word = st.word),
pr AS (SELECT run_id, sum(expected) AS ew, sum(stored) AS sw, count(expected) AS eu, count(stored) AS su,
              count(*) FILTER (WHERE stored IS NULL) AS mw, count(*) FILTER (WHERE expected IS NULL) AS xw,
              count(*) FILTER (WHERE expected <> stored) AS dc FROM bo GROUP BY 1)
SELECT ok.run_id, coalesce(ew, 0)::BIGINT AS expected_words, coalesce(sw, 0)::BIGINT AS stored_words,
       coalesce(eu, 0)::BIGINT AS expected_unique, coalesce(su, 0)::BIGINT AS stored_unique,
       coalesce(mw, 0)::BIGINT AS missing_words, coalesce(xw, 0)::BIGINT AS extra_words,
       coalesce(dc, 0)::BIGINT AS differing_counts, coalesce(lost, 0)::BIGINT AS lost_files,
       coalesce(mw, 0) = 0 AND coalesce(xw, 0) = 0 AND coalesce(dc, 0) = 0 AND coalesce(lost, 0) = 0 AS matches
FROM ok LEFT JOIN pr USING (run_id) LEFT JOIN lf USING (run_id)"""


CORPUS_ROOT = "/data/corpus"


def run_input_audit(spark: SparkSession, tables_dir: str, corpus_root: str = CORPUS_ROOT) -> DataFrame:
    """Which runs read outdated files or missed some, given what their input folder held when they started."""
    files = read_table(spark, tables_dir, "corpus_files", "file_id", "path", "file_name", "byte_size", "modified_at")
    return I.input_audit(_runs(spark, tables_dir), _inputs(spark, tables_dir), files, corpus_root)


RUN_INPUT_AUDIT_SQL = f"""
WITH r AS (SELECT * FROM count_runs WHERE starts_with(input_path, '{CORPUS_ROOT}/')),
due AS (SELECT DISTINCT ON (r.run_id, f.path) r.run_id, f.path, f.file_id, f.byte_size, f.modified_at
        FROM r JOIN corpus_files f ON starts_with(f.path, r.input_path || '/') AND f.modified_at <= r.started_at
        WHERE left(f.file_name, 1) NOT IN ('_', '.') ORDER BY r.run_id, f.path, f.modified_at DESC, f.file_id DESC),
was AS (SELECT DISTINCT ON (run_id, path) * FROM run_input_files WHERE run_id IN (SELECT run_id FROM r)),
b AS (SELECT coalesce(due.run_id, was.run_id) AS run_id, coalesce(due.path, was.path) AS path, due.file_id AS due_file_id,
        CASE WHEN was.path IS NULL THEN 'unread' WHEN due.path IS NULL THEN 'unknown'
             WHEN was.byte_size = due.byte_size AND was.modified_at = due.modified_at THEN 'current'
             WHEN was.modified_at < due.modified_at THEN 'outdated' ELSE 'changed' END AS finding
      FROM due FULL JOIN was ON due.run_id = was.run_id AND due.path = was.path)
SELECT run_id, path, status, due_file_id, finding FROM b JOIN r USING (run_id)"""
