"""DuckDB SQL fragments used by the expected-result SQL of the queries.

The expected-result SQL states independently what a query returns, over the same
tables registered as views under their table names.  Java's root-locale
``lower`` maps the Kelvin sign to ``k`` and dotted capital I to ``i`` plus a
combining dot; DuckDB's lowercasing differs on the second, so the fragments
apply both mappings before lowercasing.
"""

from __future__ import annotations


def lowered(expr: str) -> str:
    return f"lower(replace(replace({expr}, chr(304), 'i' || chr(775)), chr(8490), 'k'))"


def strip_token_list(expr: str) -> str:
    """List of strip pieces of ``expr`` (may hold empty strings; filter ``<> ''``)."""
    return (
        f"string_split_regex(regexp_replace({lowered(expr)}, '[^a-z0-9 \\t\\n\\r\\f]', '', 'g'), "
        f"'[ \\t\\n\\r\\f]+')"
    )


def split_token_list(expr: str) -> str:
    """List of split pieces of ``expr`` (may hold empty strings; filter ``<> ''``)."""
    return f"string_split_regex({lowered(expr)}, '[^a-z0-9]+')"


def token_list(expr: str, mode: str) -> str:
    return strip_token_list(expr) if mode == "strip" else split_token_list(expr)


def clean_token_list(expr: str, mode: str) -> str:
    """List of non-empty tokens of ``expr`` in order."""
    return f"list_filter({token_list(expr, mode)}, lambda x: x <> '')"


def line_list(expr: str) -> str:
    """List of lines of a multi-line text (caller excludes null and empty text)."""
    return f"string_split_regex(regexp_replace({expr}, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')"


def bucket_of(expr: str) -> str:
    first = f"lower(substr({expr}, 1, 1))"
    return (
        f"(CASE WHEN {first} BETWEEN 'a' AND 'f' THEN 0 WHEN {first} BETWEEN 'g' AND 'n' THEN 1 "
        f"WHEN {first} BETWEEN 'o' AND 's' THEN 2 WHEN {first} BETWEEN 't' AND 'z' THEN 3 ELSE 0 END)::INT"
    )


def hash_of(expr: str) -> str:
    return (
        f"list_reduce(list_prepend(1::BIGINT, list_transform(string_split({expr}, ''), "
        f"lambda c: ascii(c)::BIGINT)), lambda h, c: (h * 31 + c) % 2147483648)"
    )


# Current corpus of the corpus tables: visible names, newest version per path,
# one row per (file_id, byte_offset).
CURRENT_FILES = """
current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM corpus_files WHERE NOT (file_name LIKE '\\_%' ESCAPE '\\' OR file_name LIKE '.%')
  ) WHERE rn = 1
),
current_lines AS (
  SELECT DISTINCT ON (l.file_id, l.byte_offset) l.file_id, l.byte_offset, l.line_no, l.text,
         f.path, f.folder, f.topic, f.modified_at
  FROM corpus_lines l JOIN current_files f USING (file_id)
)"""


def current_tokens(mode: str = "strip", extra: str = "") -> str:
    """CTE ``tokens``: one row per token of the current corpus with its file and line."""
    return f"""{CURRENT_FILES},
tokens AS (
  SELECT * FROM (
    SELECT file_id, byte_offset, line_no, path, folder, topic, modified_at{extra},
           unnest({token_list('text', mode)}) AS word
    FROM current_lines
  ) WHERE word <> ''
)"""
