WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(index_day, '[0-9]{8}')
        THEN epoch_us(try_strptime(index_day, '%Y%m%d')) // 1000000 END AS written_on
    FROM index_writes
)
SELECT DISTINCT dt, mid, to_timestamp(max(written_on) OVER (PARTITION BY dt) + 172800) AS expires_at
FROM dated
QUALIFY expires_at > to_timestamp(max(written_on) OVER ())
