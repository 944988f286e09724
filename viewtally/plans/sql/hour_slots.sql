SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts)::INT AS slot_no,
       date, hour
FROM request_hours
