SELECT dt, grouping(ar, ch, vc)::INT AS rolled_up, ar, ch, vc, count(*) AS devices
FROM device_days
GROUP BY dt, CUBE (ar, ch, vc)
