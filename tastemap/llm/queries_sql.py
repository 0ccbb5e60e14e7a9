"""DuckDB reference queries used by the tests for corpus jobs whose output can be fully expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original FROM payloads
), typed AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM compared
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM typed
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), placed AS (
    SELECT row_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), ahead AS (
    SELECT row_id, start,
           list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM placed
), runs AS (
    SELECT row_id, start, next_words[:size] AS run
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(next_words)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
"""
