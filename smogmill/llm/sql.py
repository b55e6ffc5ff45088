"""DuckDB implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
        unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT row_no, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([words[i : i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hit_words USING (row_no) WHERE NOT is_item GROUP BY row_no, id
"""
