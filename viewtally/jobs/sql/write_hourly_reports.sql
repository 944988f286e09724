WITH due AS (
    SELECT date, hour, report_name AS file_name
    FROM requested
    SEMI JOIN file_track USING (date, hour)
    ANTI JOIN reports USING (date, hour)
)
SELECT file_name, 0 AS line_no, 'page,domain,total_page_count' AS record FROM due
UNION ALL
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY domain NULLS LAST, rank)::INT,
       array_to_string([
           CASE WHEN field = '' OR regexp_matches(field, '[,"\r\n]')
                THEN '"' || replace(field, '"', '""') || '"' ELSE coalesce(field, '') END
           FOR field IN [page, domain, total_page_count::VARCHAR]], ',')
FROM stored_reports JOIN due USING (date, hour)
