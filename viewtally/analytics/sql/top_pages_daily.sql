WITH pages AS (
    SELECT date, domain, page, sum(views)::BIGINT AS total,
           first(hour ORDER BY views DESC, hour) AS peak_hour
    FROM hourly
    GROUP BY ALL
)
SELECT date, domain,
       row_number() OVER (PARTITION BY date, domain ORDER BY total DESC, page)::INT AS rank,
       page, total AS views, total / sum(total) OVER (PARTITION BY date, domain) AS share, peak_hour
FROM pages
QUALIFY rank <= 25
