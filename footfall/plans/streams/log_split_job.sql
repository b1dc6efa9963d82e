WITH sections(section, label_field, is_list) AS (
    VALUES ('start', 'entry', false), ('page', 'page_id', false), ('err', 'code', false),
        ('actions', 'kind', true), ('shown', 'item', true)
), places AS (
    SELECT *, unnest(if(is_list, range(1, json_array_length(value)::INT + 1), [0]))::INT AS place
    FROM (SELECT DISTINCT *, msg_value -> section AS value FROM records CROSS JOIN sections)
), parts AS (
    SELECT *, CASE WHEN is_list THEN value -> (place - 1) ELSE value END AS part,
        CASE WHEN section = 'actions' AND regexp_full_match(part ->> 'ts', '[0-9]{1,13}')
            THEN (part ->> 'ts')::BIGINT ELSE ts END AS own_ts
    FROM places
)
SELECT partition_id, msg_offset, section, place, mid, part ->> label_field AS label,
    strftime(make_timestamp(own_ts * 1000), '%Y-%m-%d') AS dt, own_ts AS ts
FROM parts
WHERE json_type(part) = 'OBJECT'
