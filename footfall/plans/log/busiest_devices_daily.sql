SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, mid))::INT AS place, mid,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM (SELECT DISTINCT * FROM records)
GROUP BY dt, mid
QUALIFY place <= 10
