WITH marked AS (
    SELECT *, EXISTS (
        FROM blacklist_domains AS b WHERE b.page = r.page AND b.domain = r.domain) AS listed
    FROM dump_rows AS r
)
SELECT page, count(domain) AS blocked_lines, count(DISTINCT domain) AS blocked_domains,
       coalesce(sum(page_view_count) FILTER (listed), 0)::BIGINT AS listed_views,
       coalesce(sum(page_view_count) FILTER (NOT listed), 0)::BIGINT AS other_views
FROM (SELECT DISTINCT page FROM blacklist_domains WHERE page IS NOT NULL)
LEFT JOIN marked USING (page)
GROUP BY page
