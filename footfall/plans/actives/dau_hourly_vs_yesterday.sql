WITH firsts AS (
    SELECT dt, mid, min(hr) AS first_hr FROM openings GROUP BY dt, mid
), hours AS (
    SELECT dt, lpad(unnest(range(24))::VARCHAR, 2, '0') AS hr FROM (SELECT DISTINCT dt FROM firsts)
), counts AS (
    SELECT dt, hr, count(*) FILTER (first_hr = hr) AS new_devices,
        count(*) FILTER (first_hr <= hr) AS devices_so_far
    FROM hours JOIN firsts USING (dt)
    GROUP BY dt, hr
)
SELECT today.*, yesterday.devices_so_far AS yesterday_so_far
FROM counts AS today
LEFT JOIN counts AS yesterday ON yesterday.dt::DATE = today.dt::DATE - 1 AND yesterday.hr = today.hr
