SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST, doc_id) AS hit, (hit + 1) // 2 AS page_no,
    count(*) OVER () AS total_hits, doc_id, name, score
FROM phrase_hits
