WITH RECURSIVE logins AS (
    SELECT DISTINCT mid, uid FROM index_writes WHERE uid <> ''
), links AS (
    SELECT 'device ' || mid AS one, 'account ' || uid AS other FROM logins
    UNION ALL
    SELECT 'account ' || uid, 'device ' || mid FROM logins
), reachable(mid, node) AS (
    SELECT mid, 'device ' || mid FROM index_writes
    UNION
    SELECT mid, other FROM reachable JOIN links ON one = node
)
SELECT mid, min(node[8:]) FILTER (node ^@ 'device') AS group_mid,
    count(*) FILTER (node ^@ 'device') AS group_devices,
    count(*) FILTER (node ^@ 'account') AS group_accounts
FROM reachable
GROUP BY mid
