SELECT dt, coalesce(last_page_id, '') AS from_page, coalesce(page_id, '') AS to_page,
    count(*) AS views, count(DISTINCT mid) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY dt, from_page) AS share
FROM page_views
GROUP BY dt, from_page, to_page
