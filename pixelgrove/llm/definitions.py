"""DuckDB reference SQL for some of the text queries, used by tests to compute expected results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest,
           nullif(min(page_id) OVER (PARTITION BY digest), page_id) AS earlier
    FROM pages
)
SELECT page_id, size AS payload_bytes, digest AS payload_digest,
       if(size >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
       if(size >= 100, earlier, NULL) AS refers_to,
       coalesce(nullif(url, ''), 'about:blank') AS url
FROM payloads
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
ngrams AS (
    SELECT item_id, n, unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS ngram
    FROM items
    WHERE n > 0
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
sized AS (SELECT *, unnest((SELECT list(DISTINCT n) FROM ngrams)) AS n FROM texts),
windows AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
           unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS ngram
    FROM sized
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM windows JOIN ngrams USING (ngram)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
