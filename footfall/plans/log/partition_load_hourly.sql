WITH batches AS (
    SELECT topic, partition_id, epoch_us(arrived_at) // 5000000 AS batch, count(*) AS size,
        sum(coalesce(strlen(msg_value), 0)) AS bytes
    FROM (SELECT DISTINCT * FROM app_log)
    GROUP BY ALL
)
SELECT topic, partition_id, to_timestamp(batch // 720 * 3600) AS hour_start,
    sum(size)::BIGINT AS records, sum(bytes)::BIGINT AS value_bytes, max(size) AS peak_batch,
    records / sum(records) OVER (PARTITION BY topic, hour_start) AS share
FROM batches
GROUP BY topic, partition_id, hour_start
