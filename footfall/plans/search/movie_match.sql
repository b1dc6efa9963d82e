SELECT doc_id, name, score,
    len(list_intersect(terms, ['operation', 'red', 'sea']))::INT AS matched_terms
FROM phrase_hits
