WITH asked AS (
    SELECT request_id, list_sort(list_distinct(
        [lower(word) FOR word IN regexp_extract_all(coalesce(query_text, ''), '[\p{L}\p{N}]+')]
    )) AS terms
    FROM search_requests
), answered AS (
    SELECT request_id FROM (SELECT request_id, unnest(terms) AS term FROM asked)
    SEMI JOIN (SELECT unnest(terms) AS term FROM movie_terms) USING (term)
)
SELECT coalesce(array_to_string(terms, ' '), '') AS phrase, count(*) AS requests
FROM asked ANTI JOIN answered USING (request_id)
GROUP BY phrase
