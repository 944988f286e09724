WITH ranked AS (
    SELECT date, domain, views AS own, row_number() OVER in_order AS place,
           sum(views) OVER in_order - views AS ahead,
           count(*) OVER whole AS pages, (sum(views) OVER whole)::BIGINT AS total
    FROM daily
    WINDOW whole AS (PARTITION BY date, domain),
           in_order AS (PARTITION BY date, domain ORDER BY views DESC, page)
)
SELECT date, domain, pages, total AS views, sum(own) FILTER (place <= 25) / total AS top25_share,
       count(*) FILTER (5 * ahead < 4 * total) AS pages_for_80,
       count(*) FILTER (own = 1) AS single_view_pages,
       sum(own * (pages + 1 - 2 * place)) / pages / total AS gini
FROM ranked
GROUP BY date, domain, pages, total
