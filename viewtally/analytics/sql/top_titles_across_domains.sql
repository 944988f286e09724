WITH titles AS (
    SELECT date, hour, page, sum(views)::BIGINT AS total, count(*)::INT AS domains,
           first(domain ORDER BY views DESC, domain) AS lead_domain, max(views) AS lead_views
    FROM hourly
    GROUP BY ALL
)
SELECT date, hour,
       row_number() OVER (PARTITION BY date, hour ORDER BY total DESC, page)::INT AS rank,
       page, total AS views, domains, lead_domain, lead_views
FROM titles
QUALIFY rank <= 25
