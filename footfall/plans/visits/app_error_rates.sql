SELECT dt, vc, count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (failed) AS failing_devices,
    count(DISTINCT (partition_id, msg_offset)) FILTER (failed) AS reports,
    1 - failing_devices / devices AS error_free_share
FROM (SELECT *, (msg_value ->> '$.err') IS NOT NULL AS failed FROM records)
GROUP BY dt, vc
