-- Terms that the SQL definitions share. `ts` is always the start of a row's hour.
WITH ledger AS (
    SELECT *, strptime(date::VARCHAR, '%Y%m%d') + to_hours(hour) AS ts FROM file_track
),

-- Views per page and hour over the rows with a domain, a page and a positive count.
hourly AS (
    SELECT date, hour, strptime(date::VARCHAR, '%Y%m%d') + to_hours(hour) AS ts, domain, page,
           sum(page_view_count)::BIGINT AS views
    FROM main_page_view
    WHERE domain IS NOT NULL AND page IS NOT NULL AND page_view_count > 0
    GROUP BY date, hour, domain, page
),
loaded_hourly AS (
    SELECT * FROM hourly SEMI JOIN file_track USING (date, hour)
),
daily AS (
    SELECT date, ts::DATE AS day, domain, page, sum(views)::BIGINT AS views FROM hourly GROUP BY ALL
),
hourly_lists AS (
    SELECT *, row_number() OVER (PARTITION BY ts, domain ORDER BY views DESC, page)::INT AS rank
    FROM hourly
    QUALIFY rank <= 25
),

-- The size and the report of every stored hour, over all rows.
stored_sizes AS (
    SELECT date, hour, count(*) AS row_count, coalesce(sum(page_view_count), 0)::BIGINT AS views
    FROM main_page_view
    GROUP BY ALL
),
stored_totals AS (
    SELECT date, hour, domain, page, sum(page_view_count)::BIGINT AS total_page_count
    FROM main_page_view
    GROUP BY ALL
),
stored_reports AS (
    SELECT *, row_number() OVER (
               PARTITION BY date, hour, domain
               ORDER BY total_page_count DESC NULLS LAST, page NULLS LAST)::INT AS rank
    FROM stored_totals
    QUALIFY rank <= 25
),
reports AS (
    SELECT *, TRY_CAST(file_name[1:8] AS INT) AS date, TRY_CAST(file_name[10:-5] AS INT) AS hour
    FROM report_files
    WHERE regexp_full_match(file_name, '\d{8}_(\d|1\d|2[0-3])\.csv')
      AND try_strptime(file_name[1:8], '%Y%m%d') IS NOT NULL
),
blacklist_entries AS (
    SELECT split_part(line, ' ', 1) AS domain, split_part(line, ' ', 2) AS page
    FROM blacklist_lines
    WHERE len(string_split(line, ' ')) = 2
),

-- Every name that is a dump's, its lines, and the dumps that the source lists.
dump_names AS (
    SELECT file_name, TRY_CAST(file_name[11:18] AS INT) AS date,
           TRY_CAST(file_name[20:21] AS INT) AS hour,
           try_strptime(file_name[11:21], '%Y%m%d-%H') AS ts
    FROM (SELECT file_name FROM dump_files UNION SELECT file_name FROM dump_lines)
    WHERE regexp_full_match(file_name, 'pageviews-\d{8}-([01]\d|2[0-3])0000\.gz')
      AND ts IS NOT NULL
),
judged_lines AS (
    SELECT *, CASE
               WHEN len(fields) <> 4 THEN 'field_count'
               WHEN length(fields[1]) > 20 THEN 'domain_too_long'
               WHEN NOT regexp_full_match(fields[3], '[+-]?\d+')
                 OR NOT regexp_full_match(fields[4], '[+-]?\d+')
                 OR TRY_CAST(fields[3] AS INT) IS NULL
                 OR TRY_CAST(fields[4] AS INT) IS NULL THEN 'bad_integer'
           END AS reject_reason
    FROM (SELECT *, string_split(line, ' ') AS fields FROM dump_lines)
    JOIN dump_names USING (file_name)
),
dump_rows AS (
    SELECT date, hour, fields[1] AS domain, fields[2] AS page,
           TRY_CAST(fields[3] AS INT) AS page_view_count
    FROM judged_lines
    WHERE reject_reason IS NULL
),
allowed_rows AS (
    SELECT * FROM dump_rows ANTI JOIN blacklist_domains USING (page)
),
allowed_sizes AS (
    SELECT date, hour, count(*) AS row_count, sum(page_view_count)::BIGINT AS views
    FROM allowed_rows
    GROUP BY ALL
),
source_dumps AS (
    SELECT file_name, names.date, names.hour, names.ts, published_at,
           count(line) AS total_lines, count(reject_reason) AS malformed_lines
    FROM dump_files
    JOIN dump_names AS names USING (file_name)
    LEFT JOIN judged_lines USING (file_name)
    GROUP BY ALL
),
sound_dumps AS (
    SELECT * FROM source_dumps WHERE malformed_lines = 0
),
new_dumps AS (
    SELECT * FROM sound_dumps ANTI JOIN file_track USING (file_name)
),

-- Requests, their ranges and the hours in them.
request_fields AS (
    SELECT request_id, requested_at, json_type(document) = 'OBJECT' AS is_object,
           document ->> 'start_date' AS start_date, document ->> 'end_date' AS end_date,
           document ->> 'start_hour' AS start_hour, document ->> 'end_hour' AS end_hour
    FROM (SELECT *, TRY_CAST(coalesce(conf, '{}') AS JSON) AS document FROM run_requests)
),
judged_requests AS (
    SELECT *, CASE
               WHEN is_object IS NOT TRUE THEN 'bad_json'
               WHEN coalesce(start_date, end_date, start_hour, end_hour) IS NULL THEN NULL
               WHEN (start_date || end_date || start_hour || end_hour) IS NULL THEN 'missing_field'
               WHEN NOT regexp_full_match(start_date, '\d{8}')
                 OR NOT regexp_full_match(end_date, '\d{8}')
                 OR try_strptime(start_date, '%Y%m%d') IS NULL
                 OR try_strptime(end_date, '%Y%m%d') IS NULL THEN 'bad_date'
               WHEN NOT regexp_full_match(start_hour, '[01]?\d|2[0-3]')
                 OR NOT regexp_full_match(end_hour, '[01]?\d|2[0-3]') THEN 'bad_hour'
           END AS error
    FROM request_fields
),
valid_ranges AS (
    SELECT request_id, requested_at,
           coalesce(try_strptime(start_date || ' ' || start_hour, '%Y%m%d %H'),
                    date_trunc('hour', requested_at) - INTERVAL 24 HOURS) AS start_ts,
           coalesce(try_strptime(end_date || ' ' || end_hour, '%Y%m%d %H'),
                    date_trunc('hour', requested_at)) AS end_ts
    FROM judged_requests
    WHERE error IS NULL
),
request_hours AS (
    SELECT *, strftime(ts, '%Y%m%d')::INT AS date, hour(ts)::INT AS hour
    FROM (SELECT *, unnest(range(start_ts, end_ts, INTERVAL 1 HOUR)) AS ts FROM valid_ranges)
),
requested AS (
    SELECT *, strftime(ts, 'pageviews-%Y%m%d-%H0000.gz') AS file_name,
           strftime(ts, '%Y/%Y-%m/') || file_name AS source_path,
           date || '_' || hour || '.csv' AS report_name
    FROM (SELECT DISTINCT date, hour, ts FROM request_hours)
)
