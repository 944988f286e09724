SELECT file_name, date, hour, requests
FROM file_track
JOIN (SELECT date, count(DISTINCT request_id) AS requests FROM request_hours GROUP BY date)
USING (date)
