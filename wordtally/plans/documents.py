"""Queries over a table of documents (``doc_id, text, lang, source``) and of conversations.

Each function takes a session and a tables folder and returns a lazy
DataFrame.  The ``*_SQL`` constants beside them state the same results in
DuckDB SQL over the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import counts as C
from wordtally.operators import layout as L
from wordtally.operators import stats as S
from wordtally.plans.sql import bucket_of, hash_of, line_list, token_list
from wordtally.sources.tables import read_table
from wordtally.functions.text import text_lines, words
from wordtally.sources.text import to_lines


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", *columns)


def _doc_tokens_sql(mode: str, *cols: str) -> str:
    keep = "".join(f"{c}, " for c in cols)
    return (f"SELECT * FROM (SELECT {keep}unnest({token_list('text', mode)}) AS word FROM documents) "
            f"WHERE word <> ''")


# --- word counts ----------------------------------------------------------------------------------

def strip_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every strip token of ``documents.text``: ``(word, cnt)``."""
    return C.word_count(documents(spark, tables_dir, "text"), mode="strip")


STRIP_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({_doc_tokens_sql('strip')}) GROUP BY word"


def split_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every split token of ``documents.text``: ``(word, cnt)``."""
    return C.word_count(documents(spark, tables_dir, "text"), mode="split")


SPLIT_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({_doc_tokens_sql('split')}) GROUP BY word"


def strip_tokens_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per strip token occurrence: ``(doc_id, word)``."""
    return C.tokens(documents(spark, tables_dir, "doc_id", "text"), mode="strip", keep=["doc_id"])


STRIP_TOKENS_BY_DOCUMENT_SQL = _doc_tokens_sql("strip", "doc_id")


def split_tokens_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per split token occurrence: ``(doc_id, word)``."""
    return C.tokens(documents(spark, tables_dir, "doc_id", "text"), mode="split", keep=["doc_id"])


SPLIT_TOKENS_BY_DOCUMENT_SQL = _doc_tokens_sql("split", "doc_id")


def document_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line records of ``documents.text``: ``(doc_id, line_no, text)``."""
    return to_lines(documents(spark, tables_dir, "doc_id", "text"), keep=["doc_id"])


DOCUMENT_LINE_RECORDS_SQL = f"""
WITH d AS (SELECT doc_id, {line_list('text')} AS l FROM documents WHERE text IS NOT NULL AND text <> '')
SELECT doc_id, unnest(range(1, len(l) + 1))::INT AS line_no, unnest(l) AS text FROM d"""


def source_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip-token counts within each source: ``(source, word, cnt)``."""
    return C.word_count(documents(spark, tables_dir, "source", "text"), mode="strip", by=["source"])


SOURCE_PARTIAL_COUNTS_SQL = (f"SELECT source, word, count(*)::BIGINT AS cnt FROM ({_doc_tokens_sql('strip', 'source')}) "
                             f"GROUP BY source, word")


def language_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip-token counts per document language: ``(lang, word, cnt)``."""
    return C.word_count(documents(spark, tables_dir, "lang", "text"), mode="strip", by=["lang"])


LANGUAGE_WORD_COUNTS_SQL = (f"SELECT lang, word, count(*)::BIGINT AS cnt FROM ({_doc_tokens_sql('strip', 'lang')}) "
                            f"GROUP BY lang, word")


def role_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip-token counts per conversation role, with the conversations using each word."""
    turns = read_table(spark, tables_dir, "conversations", "conv_id", "role", "text")
    return C.counts_with_groups(turns, "conversations", "conv_id", mode="strip", by=["role"])


ROLE_WORD_COUNTS_SQL = f"""
SELECT role, word, count(*)::BIGINT AS cnt, count(DISTINCT conv_id)::BIGINT AS conversations
FROM (SELECT * FROM (SELECT role, conv_id, unnest({token_list('text', 'strip')}) AS word FROM conversations)
      WHERE word <> '')
GROUP BY role, word"""


def tokenizer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose strip and split counts differ: ``(word, strip_cnt, split_cnt)``.

    One scan and one aggregation: each text yields its strip tokens tagged 1
    and its split tokens tagged 0, and both counts are summed per word
    together, so no join of two count tables is needed.
    """
    docs = documents(spark, tables_dir, "text")

    def tagged(arr: F.Column, is_strip: int) -> F.Column:
        return F.transform(arr, lambda w: F.struct(w.alias("word"), F.lit(is_strip).alias("s")))

    both = F.concat(tagged(words("text", "strip"), 1), tagged(words("text", "split"), 0))
    per_word = docs.select(F.explode(both).alias("t")).groupBy(F.col("t.word").alias("word")).agg(
        F.sum("t.s").cast("long").alias("strip_cnt"), F.sum(1 - F.col("t.s")).cast("long").alias("split_cnt"))
    return per_word.where(F.col("strip_cnt") != F.col("split_cnt"))


TOKENIZER_DIFFERENCES_SQL = f"""
WITH a AS (SELECT word, count(*)::BIGINT AS c FROM ({_doc_tokens_sql('strip')}) GROUP BY word),
     b AS (SELECT word, count(*)::BIGINT AS c FROM ({_doc_tokens_sql('split')}) GROUP BY word)
SELECT coalesce(a.word, b.word) AS word, coalesce(a.c, 0)::BIGINT AS strip_cnt, coalesce(b.c, 0)::BIGINT AS split_cnt
FROM a FULL OUTER JOIN b ON a.word = b.word WHERE coalesce(a.c, 0) <> coalesce(b.c, 0)"""


# --- statistics ----------------------------------------------------------------------------------

def document_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources, lines, strip tokens and distinct words of ``documents`` in one row."""
    docs = documents(spark, tables_dir, "source", "text")
    line_count = F.coalesce(F.size(text_lines("text")), F.lit(0))
    return S.corpus_stats(docs, mode="strip", line_count=line_count)[
        ["input_files", "total_lines", "total_words", "unique_words"]]


DOCUMENT_CORPUS_STATS_SQL = f"""
WITH lines AS (SELECT source, unnest({line_list('text')}) AS text FROM documents WHERE text IS NOT NULL AND text <> ''),
     toks AS (SELECT * FROM (SELECT unnest({token_list('text', 'strip')}) AS word FROM documents) WHERE word <> '')
SELECT (SELECT count(DISTINCT source) FROM lines)::BIGINT AS input_files,
       (SELECT count(*) FROM lines)::BIGINT AS total_lines,
       (SELECT count(*) FROM toks)::BIGINT AS total_words,
       (SELECT count(DISTINCT word) FROM toks)::BIGINT AS unique_words"""


def alphabet_bucket_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct strip words in each of the four alphabet buckets."""
    return S.bucket_stats(strip_word_counts(spark, tables_dir))


ALPHABET_BUCKET_LOAD_SQL = f"""
WITH c AS (SELECT word, count(*) AS cnt FROM ({_doc_tokens_sql('strip')}) GROUP BY word),
     b AS (SELECT {bucket_of('word')} AS bucket, sum(cnt) AS records, count(*) AS unique_words FROM c GROUP BY 1)
SELECT r.bucket::INT AS bucket, coalesce(b.records, 0)::BIGINT AS records, coalesce(b.unique_words, 0)::BIGINT AS unique_words
FROM range(4) r(bucket) LEFT JOIN b ON b.bucket = r.bucket"""


def source_reduction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows saved by counting strip tokens per source instead of keeping token rows."""
    return S.reduction_stats(source_partial_counts(spark, tables_dir))


SOURCE_REDUCTION_STATS_SQL = f"""
WITH p AS (SELECT source, word, count(*) AS cnt FROM ({_doc_tokens_sql('strip', 'source')}) GROUP BY source, word),
     a AS (SELECT coalesce(sum(cnt), 0)::BIGINT AS i, count(*)::BIGINT AS o FROM p)
SELECT i AS input_records, o AS output_records, (i - o)::BIGINT AS reduced_records,
       CASE WHEN i = 0 THEN NULL ELSE round(100.0 * (1 - o::DOUBLE / i), 2) END AS reduction_pct FROM a"""


def bucketed_strip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip counts labelled with their alphabet bucket: ``(word, cnt, bucket)``."""
    return L.with_bucket(strip_word_counts(spark, tables_dir))


BUCKETED_STRIP_COUNTS_SQL = f"SELECT word, cnt, {bucket_of('word')} AS bucket FROM ({STRIP_WORD_COUNTS_SQL})"


def sharded_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split counts labelled with their hash shard of 4: ``(word, cnt, shard)``."""
    return L.with_shard(split_word_counts(spark, tables_dir), 4)


SHARDED_SPLIT_COUNTS_SQL = f"SELECT word, cnt, ({hash_of('word')} % 4)::INT AS shard FROM ({SPLIT_WORD_COUNTS_SQL})"


def shard_balance_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and occurrences per shard for 2 to 64 shards of the split counts."""
    return S.shard_balance(split_word_counts(spark, tables_dir), (2, 4, 8, 16, 32, 64))


SHARD_BALANCE_SWEEP_SQL = f"""
WITH c AS (SELECT word, cnt, {hash_of('word')} AS h FROM ({SPLIT_WORD_COUNTS_SQL})),
     ns AS (SELECT unnest([2, 4, 8, 16, 32, 64]) AS n),
     grid AS (SELECT n, unnest(range(n)) AS shard FROM ns),
     agg AS (SELECT n, (h % n) AS shard, count(*) AS u, sum(cnt) AS r FROM c, ns GROUP BY 1, 2)
SELECT g.n::INT AS n, g.shard::INT AS shard, coalesce(agg.u, 0)::BIGINT AS unique_words,
       coalesce(agg.r, 0)::BIGINT AS records
FROM grid g LEFT JOIN agg ON agg.n = g.n AND agg.shard = g.shard"""

