WITH points AS (
    SELECT domain, views, ln(views) AS y,
           ln(row_number() OVER (PARTITION BY domain ORDER BY views DESC)) AS x
    FROM (SELECT domain, page, sum(views) AS views FROM hourly GROUP BY ALL)
)
SELECT domain, count(*) AS pages, -regr_slope(y, x) AS exponent,
       exp(regr_intercept(y, x)) AS top_views, regr_r2(y, x) AS r_squared
FROM points
GROUP BY domain
HAVING pages >= 10 AND min(views) < max(views)
