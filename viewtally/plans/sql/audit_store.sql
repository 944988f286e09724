WITH counts AS (
    SELECT date, hour, count(*) AS stored,
           count(*) - count(DISTINCT (domain, page, page_view_count)) AS same_row,
           count(*) - count(DISTINCT (domain, page)) AS same_key,
           count(*) FILTER (
               domain IS NULL OR page IS NULL OR coalesce(page_view_count, 0) < 1) AS defective
    FROM main_page_view
    GROUP BY ALL
)
SELECT date, hour,
       l.file_name IS NOT NULL AS in_ledger, r.file_name IS NOT NULL AS has_report,
       coalesce(stored, 0) AS stored_rows, coalesce(same_row, 0) AS repeated_rows,
       coalesce(same_key, 0) AS repeated_keys, coalesce(defective, 0) AS defective_rows,
       CASE WHEN stored_rows > 0 AND NOT in_ledger THEN 'rows_without_ledger'
            WHEN has_report AND NOT in_ledger THEN 'report_without_ledger'
            WHEN in_ledger AND stored_rows = 0 THEN 'ledger_without_rows'
            WHEN in_ledger AND NOT has_report THEN 'ledger_without_report'
            ELSE 'ok' END AS finding
FROM counts
FULL JOIN file_track AS l USING (date, hour)
FULL JOIN reports AS r USING (date, hour)
