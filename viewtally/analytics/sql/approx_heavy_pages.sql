SELECT *, (sum(approx_views) OVER (PARTITION BY date))::BIGINT AS day_views
FROM (SELECT date, page, sum(views)::BIGINT AS approx_views FROM hourly GROUP BY ALL)
QUALIFY 500 * approx_views >= day_views
