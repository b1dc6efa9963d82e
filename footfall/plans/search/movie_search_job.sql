SELECT (row_number() OVER (ORDER BY rating DESC NULLS LAST, doc_id))::INT AS hit, doc_id, name, score
FROM phrase_hits
QUALIFY hit <= 2
