WITH firsts AS (
    SELECT mid, day AS first_day, ch FROM active_days
    QUALIFY day = min(day) OVER (PARTITION BY mid)
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY first_day, ch) AS cohort_size FROM firsts
)
SELECT first_day::VARCHAR AS cohort_dt, cohorts.ch, (day - first_day)::INT AS days_since,
    count(*) AS retained, cohort_size, retained / cohort_size AS rate
FROM cohorts JOIN active_days USING (mid)
GROUP BY first_day, cohorts.ch, day, cohort_size
