WITH RECURSIVE logins AS (
    SELECT * FROM (SELECT DISTINCT mid, uid FROM openings WHERE uid <> '')
    QUALIFY count(*) OVER (PARTITION BY mid) <= 10 AND count(*) OVER (PARTITION BY uid) <= 10
), reachable(mid, other) AS (
    SELECT mid, mid FROM openings
    UNION
    SELECT reachable.mid, further.mid
    FROM reachable
    JOIN logins AS own ON own.mid = reachable.other
    JOIN logins AS further ON further.uid = own.uid
), persons AS (
    SELECT dt, person, count(DISTINCT mid) AS mids
    FROM openings JOIN (SELECT mid, min(other) AS person FROM reachable GROUP BY mid) USING (mid)
    GROUP BY dt, person
)
SELECT dt, sum(mids)::BIGINT AS devices, count(*) AS people,
    count(*) FILTER (mids > 1) AS multi_device_people
FROM persons
GROUP BY dt
