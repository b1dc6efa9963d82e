WITH top_level AS (
    SELECT partition_id, msg_offset, arrived_at, field.key AS path, field.type, field.value
    FROM objects, json_each(doc) AS field
    WHERE topic = 'ODS_BASE_LOG'
), paths AS (
    SELECT partition_id, msg_offset, arrived_at, path, type FROM top_level
    UNION ALL
    SELECT partition_id, msg_offset, arrived_at, parent.path || '.' || field.key, field.type
    FROM top_level AS parent, json_each(parent.value) AS field
    WHERE parent.type = 'OBJECT'
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number' END AS json_type,
    count(DISTINCT (partition_id, msg_offset)) AS records,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM paths
GROUP BY ALL
