WITH earlier AS (
    SELECT day + 1 AS day, domain, page, views AS earlier_views FROM daily
), gains AS (
    SELECT date, domain, page, views, coalesce(earlier_views, 0) AS previous_views,
           views - previous_views AS gain
    FROM daily LEFT JOIN earlier USING (day, domain, page)
    WHERE gain > 0 AND day IN (SELECT day FROM earlier)
)
SELECT date, domain,
       row_number() OVER (PARTITION BY date, domain ORDER BY gain DESC, page)::INT AS rank,
       page, views, previous_views, gain
FROM gains
QUALIFY rank <= 25
