WITH runs AS (
    SELECT mid, min(day) AS first_day, max(day) AS last_day, count(*) AS days
    FROM (
        SELECT mid, day, day - (row_number() OVER (PARTITION BY mid ORDER BY day))::INT AS run
        FROM active_days
    )
    GROUP BY mid, run
)
SELECT mid, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
    first(first_day ORDER BY days DESC, first_day)::VARCHAR AS longest_from,
    coalesce(max(absence), 0) AS longest_absence
FROM (
    SELECT *, first_day - lag(last_day) OVER (PARTITION BY mid ORDER BY first_day) - 1 AS absence
    FROM runs
)
GROUP BY mid
