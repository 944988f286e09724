WITH stored AS (
    SELECT date, hour, domain, page, sum(page_view_count)::BIGINT AS old_views
    FROM main_page_view ANTI JOIN blacklist_domains USING (page)
    WHERE domain IS NOT NULL AND page IS NOT NULL AND page_view_count IS NOT NULL
    GROUP BY ALL
), corrected AS (
    SELECT date, hour, domain, page, sum(page_view_count)::BIGINT AS new_views
    FROM allowed_rows
    GROUP BY ALL
)
SELECT date, hour, domain, page,
       CASE WHEN old_views IS NULL THEN 'added'
            WHEN new_views IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_views, new_views
FROM (FROM stored FULL JOIN corrected USING (date, hour, domain, page))
SEMI JOIN file_track USING (date, hour)
SEMI JOIN sound_dumps USING (date, hour)
WHERE old_views IS DISTINCT FROM new_views
