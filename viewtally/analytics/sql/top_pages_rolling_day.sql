WITH windows AS (
    SELECT ends.date, ends.hour, domain, page, sum(views)::BIGINT AS views
    FROM (SELECT DISTINCT date, hour, ts FROM hourly) AS ends
    JOIN hourly ON hourly.ts BETWEEN ends.ts - INTERVAL 23 HOURS AND ends.ts
    GROUP BY ALL
)
SELECT date, hour, domain,
       row_number() OVER (PARTITION BY date, hour, domain ORDER BY views DESC, page)::INT AS rank,
       page, views
FROM windows
QUALIFY rank <= 25
