SELECT dt, mid, min(arrived_at) AS first_arrival
FROM openings
WHERE abs(arrival_date - dt::DATE) <= 1
GROUP BY dt, mid
