SELECT term, doc_id, count(*)::INT AS occurrences, min(place)::INT AS first_place,
    count(*) OVER (PARTITION BY term) AS term_movies
FROM (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM movie_terms)
GROUP BY term, doc_id
