WITH busy AS (
    SELECT domain, page, sum(views)::BIGINT AS total FROM loaded_hourly GROUP BY ALL
    HAVING total >= 500
), means AS (
    SELECT domain, page, total, hour, coalesce(sum(views), 0) / loaded AS mean
    FROM (SELECT *, unnest(range(24))::INT AS hour FROM busy)
    JOIN (SELECT hour, count(*) AS loaded FROM file_track GROUP BY hour) USING (hour)
    LEFT JOIN loaded_hourly USING (domain, page, hour)
    GROUP BY domain, page, total, hour, loaded
)
SELECT domain, page, total AS views, min(mean) AS low_mean, max(mean) AS high_mean
FROM means
GROUP BY ALL
HAVING high_mean <= 2 * low_mean
