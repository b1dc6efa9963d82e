SELECT days.dt, count(DISTINCT mid) FILTER (seen.day = days.day) AS dau,
    count(DISTINCT mid) FILTER (seen.day > days.day - 7) AS wau, count(DISTINCT mid) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT dt, day FROM active_days) AS days
JOIN active_days AS seen ON seen.day BETWEEN days.day - 29 AND days.day
GROUP BY days.dt
