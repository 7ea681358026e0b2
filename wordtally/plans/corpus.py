"""Queries over the current corpus of a listed folder (``corpus_files`` + ``corpus_lines``).

The current corpus is what a folder-reading count job sees: visible file
names, the newest version of each path, one row per stored line (copies of a
retried load removed).  See :mod:`wordtally.sources.corpus`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.time import utc_date
from wordtally.operators import corpus_checks as Q
from wordtally.operators import counts as C
from wordtally.operators import ngrams as G
from wordtally.operators import ranking as R
from wordtally.operators.layout import shard_preview, with_shard
from wordtally.operators.spelling import spelling_corrections
from wordtally.plans.sql import CURRENT_FILES, clean_token_list, current_tokens, hash_of, strip_token_list
from wordtally.sources.corpus import current_files, current_lines
from wordtally.sources.tables import read_table
from wordtally.session import checkpoint_root


def corpus_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, tables_dir, "corpus_files")
    lines = read_table(spark, tables_dir, "corpus_lines")
    return files, lines


def corpus_lines_of(spark: SparkSession, tables_dir: str, *file_columns: str) -> DataFrame:
    """Current lines: ``file_id, byte_offset, line_no, text`` plus file columns."""
    files, lines = corpus_tables(spark, tables_dir)
    return current_lines(files, lines, *file_columns)


def corpus_counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = (), mode: str = "strip",
                  file_columns: tuple[str, ...] = ()) -> DataFrame:
    lines = corpus_lines_of(spark, tables_dir, *file_columns)
    return C.word_count(lines, mode=mode, by=list(by))


_TOKENS = current_tokens("strip")
_COUNTS = f"{_TOKENS}, c AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)"
_LINE_WORDS = f"{CURRENT_FILES}, lw AS (SELECT {clean_token_list('text', 'strip')} AS ws FROM current_lines)"


# --- rankings ------------------------------------------------------------------------------------

def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent strip tokens: ``(rank, word, cnt)``."""
    counts = corpus_counts(spark, tables_dir)
    return R.top_k(counts, k, R.by_count_then_word()).select("rank", "word", "cnt")


TOP_WORDS_SQL = f"""WITH {_COUNTS}
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, word, cnt::BIGINT AS cnt
FROM c ORDER BY cnt DESC, word LIMIT 100"""


def top_words_per_folder(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent strip tokens of each folder: ``(folder, rank, word, cnt)``."""
    counts = corpus_counts(spark, tables_dir, by=("folder",), file_columns=("folder",))
    return R.top_k_per_group(counts, ["folder"], k, R.by_count_then_word()).select("folder", "rank", "word", "cnt")


TOP_WORDS_PER_FOLDER_SQL = f"""WITH {_TOKENS},
c AS (SELECT folder, word, count(*) AS cnt FROM tokens GROUP BY 1, 2),
r AS (SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, word)::INT AS rank, word,
             cnt::BIGINT AS cnt FROM c)
SELECT * FROM r WHERE rank <= 10"""


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: current files containing it and total occurrences: ``(word, files, cnt)``."""
    per_file = corpus_counts(spark, tables_dir, by=("file_id",))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


DOCUMENT_FREQUENCY_SQL = f"""WITH {_TOKENS}
SELECT word, count(DISTINCT file_id)::BIGINT AS files, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per file, its ``k`` words of highest TF-IDF: ``(file_id, rank, word, tfidf)``.

    tf = occurrences in the file / tokens of the file; idf = ln(N / df) with N
    files that have tokens.  File sizes are one row per file (broadcast by
    size); document frequencies join on word.
    """
    # Per-file counts feed three branches (sizes, document frequencies, weights);
    # materialise them once instead of tokenizing the text three times.
    checkpoint_root(spark)
    per_file = corpus_counts(spark, tables_dir, by=("file_id",)).checkpoint(eager=True)
    sizes = per_file.groupBy("file_id").agg(F.sum("cnt").alias("n"))
    # A table of its own, so that Spark can split the files of a very frequent word.
    dfs = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint(eager=True)
    n_files = sizes.select(F.count(F.lit(1))).scalar()
    weighted = per_file.join(sizes, "file_id").join(dfs, "word").select(
        "file_id", "word", ((F.col("cnt") / F.col("n")) * F.log(n_files / F.col("df"))).alias("tfidf")
    )
    order = [F.col("tfidf").desc(), F.col("word").asc()]
    return R.top_k_per_group(weighted, ["file_id"], k, order).select("file_id", "rank", "word", "tfidf")


TFIDF_TOP_TERMS_SQL = f"""WITH {_TOKENS},
fw AS (SELECT file_id, word, count(*) AS c FROM tokens GROUP BY 1, 2),
ft AS (SELECT file_id, sum(c) AS n FROM fw GROUP BY 1),
dw AS (SELECT word, count(*) AS df FROM fw GROUP BY 1),
nn AS (SELECT count(*) AS n_files FROM ft),
s AS (SELECT fw.file_id, fw.word, (fw.c::DOUBLE / ft.n) * ln(nn.n_files::DOUBLE / dw.df) AS tfidf
      FROM fw JOIN ft USING (file_id) JOIN dw USING (word), nn),
r AS (SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY tfidf DESC, word)::INT AS rank, word, tfidf FROM s)
SELECT * FROM r WHERE rank <= 10"""


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring exactly once, with the file and line holding them."""
    lines = corpus_lines_of(spark, tables_dir)
    toks = C.tokens(lines, keep=["file_id", "line_no"])
    return (
        toks.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("file_id", "line_no")).alias("at"))
        .where(F.col("n") == 1)
        .select("word", F.col("at.file_id").alias("file_id"), F.col("at.line_no").alias("line_no"))
    )


HAPAX_WORDS_SQL = f"""WITH {_TOKENS}
SELECT word, min(file_id) AS file_id, min(line_no) AS line_no FROM tokens GROUP BY word HAVING count(*) = 1"""


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word length: distinct words and occurrences."""
    counts = corpus_counts(spark, tables_dir)
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("cnt").alias("occurrences")
    )


WORD_LENGTH_DISTRIBUTION_SQL = f"""WITH {_COUNTS}
SELECT length(word)::INT AS length, count(*)::BIGINT AS words, sum(cnt)::BIGINT AS occurrences FROM c GROUP BY 1"""


def zipf_rank_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word ranked by count: ``(rank, word, cnt, share, cum_share)``."""
    counts = corpus_counts(spark, tables_dir)
    ranked = R.global_rank(counts, R.by_count_then_word(), "cnt")
    total = ranked.agg(F.max("running")).scalar()
    return ranked.select(
        "rank", "word", "cnt",
        (F.col("cnt") / total).alias("share"),
        (F.col("running") / total).alias("cum_share"),
    )


ZIPF_RANK_FREQUENCY_SQL = f"""WITH {_COUNTS}, t AS (SELECT sum(cnt)::DOUBLE AS total FROM c)
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt::BIGINT AS cnt,
       cnt::DOUBLE / total AS share,
       (sum(cnt) OVER (ORDER BY cnt DESC, word ROWS UNBOUNDED PRECEDING))::DOUBLE / total AS cum_share
FROM c, t"""


# --- growth and group rollups --------------------------------------------------------------------

def vocabulary_growth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of file modification: files, tokens, new words and cumulative vocabulary."""
    files, lines = corpus_tables(spark, tables_dir)
    cur = current_files(files).select("file_id", utc_date("modified_at").alias("day"))
    per_day_files = cur.groupBy("day").agg(F.count(F.lit(1)).alias("files"))
    toks = C.tokens(current_lines(files, lines, "modified_at").withColumn("day", utc_date("modified_at")),
                    keep=["day"])
    # One count per (day, word) from a single tokenizing pass; both the daily
    # token totals and each word's first day are read from it.
    checkpoint_root(spark)
    day_words = toks.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    per_day_tokens = day_words.groupBy("day").agg(F.sum("cnt").alias("tokens"))
    first_days = day_words.groupBy("word").agg(F.min("day").alias("day"))
    new_words = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    zero = F.lit(0).cast("long")
    days = (
        per_day_files.join(per_day_tokens, "day", "left").join(new_words, "day", "left")
        .select("day", "files", F.coalesce("tokens", zero).alias("tokens"),
                F.coalesce("new_words", zero).alias("new_words"))
    )
    # One row per day: the running sum runs over a small table.
    growth = F.sum("new_words").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("vocabulary", growth.cast("long"))


VOCABULARY_GROWTH_BY_DAY_SQL = f"""WITH {_TOKENS},
fd AS (SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS files FROM current_files GROUP BY 1),
t AS (SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, word FROM tokens),
td AS (SELECT day, count(*) AS tokens FROM t GROUP BY 1),
nw AS (SELECT d, count(*) AS new_words FROM (SELECT word, min(day) AS d FROM t GROUP BY word) GROUP BY d)
SELECT fd.day, fd.files::BIGINT AS files, coalesce(td.tokens, 0)::BIGINT AS tokens,
       coalesce(nw.new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(nw.new_words, 0)) OVER (ORDER BY fd.day))::BIGINT AS vocabulary
FROM fd LEFT JOIN td USING (day) LEFT JOIN nw ON nw.d = fd.day"""


def folder_rollup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per folder, per top-level folder and overall: ``(level, scope, word, cnt)``.

    Counted once per (folder, word) and then rolled up with grouping sets over
    that pre-aggregated table, in a single aggregation.
    """
    per_folder = corpus_counts(spark, tables_dir, by=("folder",), file_columns=("folder",)).withColumn(
        "top", F.substring_index("folder", "/", 1)
    )
    rolled = per_folder.groupingSets([["folder", "word"], ["top", "word"], ["word"]], "folder", "top", "word").agg(
        F.sum("cnt").alias("cnt"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 2, "folder").when(F.col("gid") == 4, "top").otherwise("all")
    scope = F.when(F.col("gid") == 2, F.col("folder")).when(F.col("gid") == 4, F.col("top")).otherwise(F.lit(""))
    return rolled.select(level.alias("level"), scope.alias("scope"), "word", "cnt")


FOLDER_ROLLUP_COUNTS_SQL = f"""WITH {_TOKENS}, c AS (SELECT folder, word, count(*) AS cnt FROM tokens GROUP BY 1, 2)
SELECT 'folder' AS level, folder AS scope, word, cnt::BIGINT AS cnt FROM c
UNION ALL SELECT 'top', split_part(folder, '/', 1), word, sum(cnt)::BIGINT FROM c GROUP BY 2, 3
UNION ALL SELECT 'all', '', word, sum(cnt)::BIGINT FROM c GROUP BY 3"""


def topic_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hand-labelled topic and word: occurrences and labelled files containing it."""
    lines = corpus_lines_of(spark, tables_dir, "topic").where(F.col("topic").isNotNull())
    return C.counts_with_groups(lines, "files", "file_id", by=["topic"])


TOPIC_WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT topic, word, count(*)::BIGINT AS cnt, count(DISTINCT file_id)::BIGINT AS files
FROM tokens WHERE topic IS NOT NULL GROUP BY 1, 2"""


# --- sequences within lines ----------------------------------------------------------------------

def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of adjacent strip-token pairs within a line."""
    return G.bigram_counts(corpus_lines_of(spark, tables_dir))


BIGRAM_COUNTS_SQL = f"""WITH {_LINE_WORDS}, p AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM lw)
SELECT ws[i] AS first, ws[i + 1] AS second, count(*)::BIGINT AS cnt FROM p GROUP BY 1, 2"""


def trigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of runs of three adjacent strip tokens within a line."""
    return G.trigram_counts(corpus_lines_of(spark, tables_dir))


TRIGRAM_COUNTS_SQL = f"""WITH {_LINE_WORDS}, p AS (SELECT ws, unnest(range(1, len(ws) - 1)) AS i FROM lw)
SELECT ws[i] AS w1, ws[i + 1] AS w2, ws[i + 2] AS w3, count(*)::BIGINT AS cnt FROM p GROUP BY 1, 2, 3"""


def line_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unordered pair of distinct words: lines holding both."""
    return G.cooccurrence_pairs(corpus_lines_of(spark, tables_dir))


LINE_COOCCURRENCE_PAIRS_SQL = f"""WITH {_LINE_WORDS},
s AS (SELECT list_sort(list_distinct(ws)) AS s FROM lw),
p AS (SELECT s, unnest(range(1, len(s) + 1)) AS i FROM s),
q AS (SELECT s[i] AS a, unnest(s[i + 1:]) AS b FROM p)
SELECT a AS word_a, b AS word_b, count(*)::BIGINT AS lines FROM q GROUP BY 1, 2"""


def collocations_pmi(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Adjacent pairs seen at least ``min_count`` times with their PMI score."""
    return G.pmi_collocations(corpus_lines_of(spark, tables_dir), min_count)


COLLOCATIONS_PMI_SQL = f"""WITH {_LINE_WORDS},
tt AS (SELECT sum(len(ws))::DOUBLE AS t, sum(greatest(len(ws) - 1, 0))::DOUBLE AS b FROM lw),
u AS (SELECT w, count(*) AS c FROM (SELECT unnest(ws) AS w FROM lw) GROUP BY w),
p AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM lw),
bg AS (SELECT ws[i] AS first, ws[i + 1] AS second, count(*) AS cnt FROM p GROUP BY 1, 2)
SELECT first, second, cnt::BIGINT AS cnt, ln((cnt / tt.b) / ((ua.c / tt.t) * (ub.c / tt.t))) AS pmi
FROM bg JOIN u ua ON ua.w = first JOIN u ub ON ub.w = second, tt WHERE cnt >= 5"""


def line_token_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines have each number of strip tokens."""
    return Q.line_token_histogram(corpus_lines_of(spark, tables_dir))


LINE_TOKEN_HISTOGRAM_SQL = f"""WITH {_LINE_WORDS}
SELECT len(ws)::BIGINT AS tokens, count(*)::BIGINT AS lines FROM lw GROUP BY 1"""


# --- corpus checks -------------------------------------------------------------------------------

def non_ascii_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current file: how much of its text lies outside ASCII."""
    return Q.non_ascii_loss(corpus_lines_of(spark, tables_dir))


NON_ASCII_LOSS_BY_FILE_SQL = f"""WITH {CURRENT_FILES},
x AS (SELECT file_id, length(text) AS cp, length(regexp_replace(text, '[\\x00-\\x7F]', '', 'g')) AS na FROM current_lines)
SELECT file_id, count(*)::BIGINT AS lines, sum(cp)::BIGINT AS code_points, sum(na)::BIGINT AS non_ascii,
       (count(*) FILTER (WHERE na > 0))::BIGINT AS lines_with_non_ascii,
       CASE WHEN sum(cp) > 0 THEN sum(na)::DOUBLE / sum(cp) END AS non_ascii_share
FROM x GROUP BY file_id"""


def duplicate_lines_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank line texts found in two or more current files."""
    return Q.duplicate_lines(corpus_lines_of(spark, tables_dir))


DUPLICATE_LINES_ACROSS_FILES_SQL = f"""WITH {CURRENT_FILES},
t AS (SELECT file_id, regexp_replace(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END,
                                     '\\r$', '') AS tx FROM current_lines)
SELECT tx AS text, count(DISTINCT file_id)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM t WHERE NOT regexp_full_match(tx, '[\\t-\\r\\x{{85}}\\p{{Z}}]*') GROUP BY tx HAVING count(DISTINCT file_id) >= 2"""


def exact_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of current files with identical line content."""
    return Q.exact_duplicate_files(corpus_lines_of(spark, tables_dir))


EXACT_DUPLICATE_FILES_SQL = f"""WITH {CURRENT_FILES},
c AS (SELECT file_id, count(*) AS n,
             string_agg(regexp_replace(text, '\\r$', ''), chr(10) ORDER BY line_no) AS content
      FROM current_lines GROUP BY file_id),
g AS (SELECT file_id, min(file_id) OVER (PARTITION BY n, content) AS gid,
             count(*) OVER (PARTITION BY n, content) AS gs FROM c)
SELECT file_id, gid AS group_id, gs::BIGINT AS group_size FROM g WHERE gs >= 2"""


def file_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: hidden, current, stored rows, lines, blank lines and strip tokens."""
    files, lines = corpus_tables(spark, tables_dir)
    return Q.file_inventory(files, lines)


FILE_INVENTORY_REPORT_SQL = f"""WITH {CURRENT_FILES},
pl AS (SELECT file_id, byte_offset, count(*) AS copies, first(text) AS text FROM corpus_lines GROUP BY 1, 2),
pf AS (SELECT file_id, sum(copies) AS stored_rows, count(*) AS lines,
              count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\r\\f\\n]*')) AS blank_lines,
              sum(len(list_filter({strip_token_list('text')}, lambda x: x <> ''))) AS tokens
       FROM pl GROUP BY 1)
SELECT f.file_id, f.path, (f.file_name LIKE '\\_%' ESCAPE '\\' OR f.file_name LIKE '.%') AS hidden,
       (cf.file_id IS NOT NULL) AS current, coalesce(pf.stored_rows, 0)::BIGINT AS stored_rows,
       coalesce(pf.lines, 0)::BIGINT AS lines, coalesce(pf.blank_lines, 0)::BIGINT AS blank_lines,
       coalesce(pf.tokens, 0)::BIGINT AS tokens
FROM corpus_files f LEFT JOIN current_files cf USING (file_id) LEFT JOIN pf USING (file_id)"""


def sharded_output_preview(spark: SparkSession, tables_dir: str, shard: int = 0, limit: int = 20) -> DataFrame:
    """The first ``limit`` words of hash shard ``shard`` (of 4) of the split counts, by word bytes."""
    counts = corpus_counts(spark, tables_dir, mode="split")
    return shard_preview(with_shard(counts, 4), shard, limit)


SHARDED_OUTPUT_PREVIEW_SQL = f"""WITH {current_tokens('split')},
c AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word)
SELECT word, cnt FROM c WHERE {hash_of('word')} % 4 = 0 ORDER BY word LIMIT 20"""


def per_file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip counts within each current file: ``(file_id, path, word, cnt)``.

    The per-file counts a combiner would emit; TF-IDF, similarity and learning
    queries all start from this table.
    """
    return corpus_counts(spark, tables_dir, by=("file_id", "path"), file_columns=("path",))


PER_FILE_WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT file_id, path, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2, 3"""


# --- spelling ------------------------------------------------------------------------------------

def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that look like misspellings of a much more frequent word, with that word."""
    return spelling_corrections(corpus_counts(spark, tables_dir))


SPELLING_SUGGESTIONS_SQL = f"""WITH {_COUNTS},
w AS (SELECT word, cnt FROM c WHERE regexp_full_match(word, '[a-z]{{4,}}')),
p AS (SELECT w.word, w.cnt, s.word AS suggestion, s.cnt AS suggestion_cnt,
             row_number() OVER (PARTITION BY w.word ORDER BY s.cnt DESC, s.word) AS n
      FROM w JOIN w s ON s.cnt >= 10 * w.cnt AND abs(length(s.word) - length(w.word)) <= 1
       AND damerau_levenshtein(w.word, s.word) = 1)
SELECT word, cnt::BIGINT AS cnt, suggestion, suggestion_cnt::BIGINT AS suggestion_cnt FROM p WHERE n = 1"""
