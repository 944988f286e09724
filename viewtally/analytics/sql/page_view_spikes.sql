WITH judged AS (
    SELECT this.ts, count(*) AS loaded
    FROM ledger AS this
    JOIN ledger AS earlier ON earlier.ts >= this.ts - INTERVAL 24 HOURS AND earlier.ts < this.ts
    GROUP BY ALL
    HAVING loaded >= 12
), with_past AS (
    SELECT *, coalesce(sum(views) OVER (
               PARTITION BY domain, page ORDER BY ts
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS past
    FROM loaded_hourly
)
SELECT date, hour, domain, page, views, past / loaded AS baseline
FROM with_past JOIN judged USING (ts)
WHERE views >= 50 AND views * loaded >= 5 * past
