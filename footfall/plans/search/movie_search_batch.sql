WITH asked AS (
    SELECT request_id, lower(unnest(regexp_extract_all(query_text, '[\p{L}\p{N}]+'))) AS term
    FROM search_requests
), matches AS (
    SELECT DISTINCT request_id, doc_id
    FROM asked JOIN (SELECT doc_id, unnest(terms) AS term FROM movie_terms) USING (term)
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY CASE WHEN sort_order = 'asc' THEN rating END NULLS LAST, rating DESC NULLS LAST, doc_id
    ) AS hit,
    doc_id, name, score
FROM matches JOIN search_requests USING (request_id) JOIN movie_terms USING (doc_id)
WHERE coalesce(page_from, 0) >= 0
QUALIFY hit - coalesce(page_from, 0) BETWEEN 1 AND coalesce(page_size, 2)
