WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY date, domain ORDER BY views) AS place,
           count(*) OVER (PARTITION BY date, domain) AS observations
    FROM (SELECT date, domain, views FROM hourly UNION ALL SELECT NULL, domain, views FROM hourly)
)
SELECT date, domain, observations,
       min(views) FILTER (100 * place >= 50 * observations) AS p50,
       min(views) FILTER (100 * place >= 90 * observations) AS p90,
       min(views) FILTER (100 * place >= 99 * observations) AS p99
FROM placed
GROUP BY ALL
