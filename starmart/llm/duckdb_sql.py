"""DuckDB SQL reference implementations used to test some of the corpus queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
    UNION ALL
    SELECT 'item', item_id, row_number() OVER (), text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE kind = 'document'
), stretches AS (
    SELECT row_no, place, unnest((SELECT list(DISTINCT width) FROM windows)) AS width, ahead
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM placed)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + w.width)) AS place
    FROM stretches s
    JOIN windows w ON w.width = s.width AND w.passage = array_to_string(ahead[1:s.width], ' ')
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (row_no) WHERE kind = 'document'
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""
