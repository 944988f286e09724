WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS size
    FROM (SELECT DISTINCT domain, page FROM hourly)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.size AS titles_a, b.size AS titles_b,
       count(*) AS shared_titles, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM titles AS a JOIN titles AS b ON a.page = b.page AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
