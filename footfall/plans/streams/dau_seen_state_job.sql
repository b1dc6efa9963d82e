SELECT DISTINCT dt, mid,
    max(arrived_at) OVER (PARTITION BY dt, lifetime) + INTERVAL 24 HOURS AS expires_at
FROM set_openings
QUALIFY expires_at > (SELECT max(arrived_at) FROM app_log WHERE topic = 'ODS_BASE_LOG')
