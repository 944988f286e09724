SELECT CASE grouping(date, hour, domain)
           WHEN 0 THEN 'hour_domain' WHEN 1 THEN 'hour' WHEN 2 THEN 'day_domain'
           WHEN 3 THEN 'day' WHEN 6 THEN 'domain' ELSE 'total' END AS level,
       date, hour, domain, sum(views)::BIGINT AS views, count(DISTINCT (domain, page)) AS pages
FROM hourly
GROUP BY GROUPING SETS ((date, hour, domain), (date, hour), (date, domain), (date), (domain), ())
HAVING count(*) > 0
