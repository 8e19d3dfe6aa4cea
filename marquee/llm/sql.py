"""Reference DuckDB SQL for the corpus queries, where expressible. Tests compare each query with its reference."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""
regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""


def _word_windows_sql(table: str, count: int) -> str:
    """Build SQL that unnests `words`, adding each word's zero-based `place` and the `count`-gram `ahead` it starts."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(count)
    )
    return f"""
    SELECT *, [{lead_exprs}] AS ahead
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(n_words)) AS place FROM {table})
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
    """


_TOKENIZED_COLUMNS = (
    f"row_number() OVER () AS row_no, {_WORDS} AS words, len(words) AS n_words"
)

CONTAMINATED_DOCUMENTS = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_TOKENIZED_COLUMNS} FROM documents
), items AS (
    SELECT item_id, {_TOKENIZED_COLUMNS}, least(n_words, 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, ahead[:width] AS run FROM ({_word_windows_sql("items", 10)}) WHERE place + width <= n_words
), runs AS (
    SELECT row_no, place, ahead[:width] AS run
    FROM ({_word_windows_sql("docs", 10)}), (SELECT DISTINCT width FROM windows) WHERE place + width <= n_words
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS words_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS quoted
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (run))
    GROUP BY ALL
)
SELECT doc_id, n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(quoted), 0) AS n_items,
       sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256, quoted IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)
"""

LICENSE_MENTIONS = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_TOKENIZED_COLUMNS} FROM documents
), mentions AS (
    SELECT row_no, place, CASE WHEN ahead[2] = 'license' AND word IN ('mit', 'apache') THEN word
                               WHEN ahead = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM ({_word_windows_sql("docs", 3)}) WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN mentions USING (row_no) GROUP BY row_no, doc_id, n_words
"""
