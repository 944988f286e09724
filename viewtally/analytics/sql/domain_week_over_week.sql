WITH comparable AS (
    SELECT date, ts, (count(*) OVER (PARTITION BY date))::INT AS comparable_hours
    FROM ledger
    WHERE ts - INTERVAL 7 DAYS IN (SELECT ts FROM ledger)
), both_weeks AS (
    SELECT ts, domain, views AS this_week, 0 AS last_week FROM hourly
    UNION ALL
    SELECT ts + INTERVAL 7 DAYS, domain, 0, views FROM hourly
)
SELECT date, domain, comparable_hours, sum(this_week)::BIGINT AS views,
       sum(last_week)::BIGINT AS previous_views, sum(this_week) / nullif(sum(last_week), 0) AS ratio
FROM both_weeks JOIN comparable USING (ts)
GROUP BY ALL
