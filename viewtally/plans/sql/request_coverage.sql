WITH loaded AS (
    SELECT date, hour, file_name, views FROM file_track LEFT JOIN stored_sizes USING (date, hour)
)
SELECT request_id, count(ts) AS range_hours, count(loaded.file_name) AS loaded_hours,
       count(reports.file_name) AS reported_hours, coalesce(sum(views), 0)::BIGINT AS views
FROM valid_ranges
LEFT JOIN request_hours USING (request_id)
LEFT JOIN loaded USING (date, hour)
LEFT JOIN reports USING (date, hour)
GROUP BY request_id
