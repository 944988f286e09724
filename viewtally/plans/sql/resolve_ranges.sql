SELECT request_id, start_ts, end_ts, error
FROM judged_requests LEFT JOIN valid_ranges USING (request_id)
