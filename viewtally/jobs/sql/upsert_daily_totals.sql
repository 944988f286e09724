WITH contributions AS (
    SELECT *, false AS merged
    FROM main_page_view SEMI JOIN file_track USING (date, hour)
    WHERE domain IS NOT NULL AND page IS NOT NULL AND page_view_count IS NOT NULL
    UNION ALL
    SELECT *, true
    FROM allowed_rows
    ANTI JOIN file_track USING (date, hour)
    ANTI JOIN (FROM judged_lines WHERE reject_reason IS NOT NULL) USING (date, hour)
)
SELECT date, domain, page, sum(page_view_count)::BIGINT AS views,
       count(DISTINCT hour)::INT AS hours,
       CASE WHEN bool_and(merged) THEN 'inserted'
            WHEN bool_or(merged) THEN 'updated' ELSE 'unchanged' END AS action
FROM contributions
GROUP BY ALL
