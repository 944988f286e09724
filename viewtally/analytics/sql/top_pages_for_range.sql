WITH pages AS (
    SELECT domain, page, sum(views)::BIGINT AS views, count(*)::INT AS active_hours
    FROM loaded_hourly
    WHERE ts > (SELECT max(ts) FROM ledger) - INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY views DESC, page)::INT AS rank,
       page, views, active_hours
FROM pages
QUALIFY rank <= 25
