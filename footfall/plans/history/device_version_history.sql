WITH changes AS (
    SELECT * FROM (SELECT DISTINCT mid, vc, ts, write_id FROM index_writes WHERE vc <> '')
    QUALIFY vc IS DISTINCT FROM lag(vc) OVER (PARTITION BY mid ORDER BY ts, write_id)
)
SELECT mid, (row_number() OVER life)::INT AS period_no, vc, lag(vc) OVER life AS previous_vc,
    ts AS from_ts, lead(ts) OVER life AS until_ts
FROM changes
WINDOW life AS (PARTITION BY mid ORDER BY ts, write_id)
