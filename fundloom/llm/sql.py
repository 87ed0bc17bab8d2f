"""Corpus queries stated in plain SQL for DuckDB, by exhaustive comparison. The tests hold the queries against them."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(max(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
    SELECT doc_id, len(words) AS word_count, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM words
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(word_count - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other
    FROM members ours JOIN members theirs USING (shingle)
    GROUP BY ours.doc_id, theirs.doc_id, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(nullif(url, ''), 'about:blank') AS address, coalesce(html, '') AS payload
    FROM pages
    QUALIFY page_id IS NULL OR row_number() OVER (PARTITION BY page_id ORDER BY html DESC, url DESC) = 1
), records AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS response_id,
           strlen(payload) >= 1000 AND page_id < response_id AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN response_id END AS refers_to,
       array_to_string([
           CASE WHEN contains('%:/?#[]@!$&''()*+,;=', symbol) THEN symbol ELSE url_encode(symbol) END
           FOR symbol IN string_split(address, '')
       ], '') AS url,
       NULL::VARCHAR AS error
FROM records
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM (SELECT vec_id, max(embedding) AS embedding FROM embeddings WHERE vec_id IS NOT NULL GROUP BY vec_id)
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
