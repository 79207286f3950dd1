"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ngrams_sql(table: str, id_col: str, word_pattern: str, ngram_size: int) -> str:
    """Build SQL returning each word's 1-based position (``place``) and the n-gram starting there (``run``).

    N-grams near the end of a text have fewer than ``ngram_size`` words.
    """
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(ngram_size)
    )
    return f"""
        SELECT {id_col}, n_words, place, concat_ws(' ', {lead_exprs}) AS run, word
        FROM (
            SELECT {id_col}, row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT *, row_number() OVER () AS row_no, regexp_extract_all({lowercase_expr}, '{word_pattern}') words FROM {table}))
        WINDOW in_text AS (PARTITION BY row_no ORDER BY place)"""


_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP = f"""
WITH windows AS (
    FROM ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_WORD_PATTERN, 13)}) WHERE place <= greatest(n_words - 12, 1)),
runs AS ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_WORD_PATTERN, 13)}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(r.place, r.place + least(w.n_words, 13))) AS place
    FROM runs r JOIN windows w ON r.word = w.word AND starts_with(r.run || ' ', w.run || ' '))
SELECT doc_id, size AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= size AS contaminated
FROM (SELECT doc_id, count(place) AS size FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, size"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 3)})
    WHERE place <= greatest(n_words - 2, 1)),
sets AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (FROM shingles JOIN sets USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (run)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles"""
