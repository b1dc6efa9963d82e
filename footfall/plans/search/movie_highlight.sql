SELECT row_number() OVER (ORDER BY rating NULLS LAST, doc_id) AS hit, doc_id, name, score,
    array_to_string([
        CASE WHEN lower(piece) IN ('operation', 'red', 'sea')
            THEN '<span color=''red''>' || piece || '</span>' ELSE piece END
        FOR piece IN regexp_extract_all(name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')
    ], '') AS highlighted
FROM phrase_hits
