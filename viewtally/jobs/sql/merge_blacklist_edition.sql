WITH pairs AS (
    SELECT domain, page, bool_or(edition = 'old') AS in_old, bool_or(edition = 'new') AS in_new
    FROM (SELECT *, 'old' AS edition FROM blacklist_domains WHERE page IS NOT NULL
          UNION ALL SELECT *, 'new' FROM blacklist_entries)
    GROUP BY ALL
)
SELECT domain, page,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'kept' END AS change,
       CASE WHEN NOT bool_or(in_old) OVER (PARTITION BY page) THEN 'newly_blocked'
            WHEN NOT bool_or(in_new) OVER (PARTITION BY page) THEN 'unblocked'
            ELSE 'still_blocked' END AS page_effect
FROM pairs
