WITH kept AS (
    SELECT * FROM stored_totals SEMI JOIN file_track USING (date, hour)
    QUALIFY row_number() OVER (
        PARTITION BY date, hour ORDER BY domain DESC NULLS FIRST, page NULLS LAST) <= 25
)
SELECT date || '_' || hour || '.csv' AS file_name,
       row_number() OVER (
           PARTITION BY date, hour
           ORDER BY domain NULLS LAST, total_page_count DESC NULLS LAST, page NULLS LAST
       )::INT AS line_no,
       page, domain, total_page_count
FROM kept
