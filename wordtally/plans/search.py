"""Searches over the stored index of the current corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators.phrases import phrase_matches, ranked_matches
from wordtally.plans.maintenance import inverted_index_job
from wordtally.plans.sql import CURRENT_FILES, clean_token_list
from wordtally.session import scratch_path
from wordtally.sources.slots import SlotTable
from wordtally.sources.tables import stored

COMMON_PHRASES = ("the", "Of the", "to and", "in a", "is not the")


def search_phrases(spark: SparkSession, index_dir: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, rank, path, matches, score)`` from the index stored below ``index_dir``; the text is not read."""
    store = SlotTable(spark, index_dir)
    if store.part("index") is None:
        raise ValueError(f"no search index below {index_dir}")
    # Stored, as they are read twice: to count each phrase's files and to score them.
    matches = stored(phrase_matches(store.part("index"), phrases), "phrase-matches")
    return ranked_matches(matches, store.part("lengths"))


def phrase_search_job(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = COMMON_PHRASES) -> DataFrame:
    """Index the current corpus and rank its files for ``phrases``."""
    index_dir = scratch_path(spark, "search-index")
    inverted_index_job(spark, tables_dir, index_dir)
    return search_phrases(spark, index_dir, phrases)


PHRASE_SEARCH_SQL = f"""WITH {CURRENT_FILES},
w AS (SELECT path, {clean_token_list('text', 'strip')} AS ws FROM current_lines),
n AS (SELECT path, sum(len(ws)) AS len FROM w GROUP BY path HAVING sum(len(ws)) > 0),
p AS (SELECT phrase, {clean_token_list('phrase', 'strip')} AS ps FROM (SELECT unnest({list(COMMON_PHRASES)}) AS phrase)),
h AS (SELECT phrase, path, len(list_filter(range(1, len(ws) + 1), lambda i: ws[i:i + len(ps) - 1] = ps)) AS m FROM w, p),
f AS (SELECT phrase, path, sum(m) AS m FROM h GROUP BY ALL HAVING sum(m) > 0),
s AS (SELECT phrase, path, m, len, count(*) OVER (PARTITION BY phrase) AS df, (SELECT count(*) FROM n) AS files,
             (SELECT avg(len) FROM n) AS mean FROM f JOIN n USING (path)),
r AS (SELECT phrase, path, m, ln(1 + (files - df + 0.5) / (df + 0.5)) * 2.2 * m / (m + 0.3 + 0.9 * len / mean) AS score FROM s)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, path)::INT AS rank, path, m::BIGINT AS matches, score FROM r"""
