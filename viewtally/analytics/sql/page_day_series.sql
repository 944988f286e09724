WITH grid AS (
    SELECT *, unnest(range(24))::INT AS hour
    FROM (SELECT DISTINCT date, domain, page FROM loaded_hourly)
)
SELECT date, domain, page, sum(h.views)::BIGINT AS views,
       list(CASE WHEN file_name IS NOT NULL THEN coalesce(h.views, 0) END ORDER BY hour)
           AS hourly_views
FROM grid
LEFT JOIN file_track USING (date, hour)
LEFT JOIN loaded_hourly AS h USING (date, hour, domain, page)
GROUP BY ALL
