WITH grid AS (
    SELECT date, hour, unnest((SELECT list(DISTINCT domain) FROM hourly)) AS domain FROM file_track
), totals AS (
    SELECT date, hour, domain, coalesce(sum(views), 0)::BIGINT AS views
    FROM grid LEFT JOIN hourly USING (date, hour, domain)
    GROUP BY ALL
)
SELECT *, median(views::DOUBLE) OVER (PARTITION BY domain, hour) AS usual_views
FROM totals
QUALIFY usual_views >= 100 AND 4 * views < usual_views
