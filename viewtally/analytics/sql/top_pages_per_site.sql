WITH sited AS (
    SELECT *, array_to_string(list_filter(
               string_split(domain, '.'), lambda part, n: n = 1 OR part <> 'm'), '.') AS site
    FROM hourly
), pages AS (
    SELECT date, hour, site, page, sum(views)::BIGINT AS total,
           coalesce(sum(views) FILTER (site <> domain), 0)::BIGINT AS mobile_views
    FROM sited
    GROUP BY ALL
)
SELECT date, hour, site,
       row_number() OVER (PARTITION BY date, hour, site ORDER BY total DESC, page)::INT AS rank,
       page, total AS views, mobile_views
FROM pages
QUALIFY rank <= 25
