WITH namespaces AS (
    SELECT date, domain,
           CASE WHEN colon > 1 AND page[colon + 1] NOT IN ('', '_')
                THEN left(page, colon - 1) ELSE '' END AS namespace,
           count(*) AS pages, sum(views)::BIGINT AS views
    FROM (SELECT *, strpos(page, ':') AS colon FROM daily)
    GROUP BY ALL
)
SELECT *, views / sum(views) OVER (PARTITION BY date, domain) AS share FROM namespaces
