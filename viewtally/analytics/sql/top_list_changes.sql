WITH earlier AS (
    SELECT ts + INTERVAL 1 HOUR AS ts, domain, page, rank AS previous_rank FROM hourly_lists
), compared AS (
    SELECT DISTINCT date, hour, ts FROM hourly SEMI JOIN earlier USING (ts)
)
SELECT date, hour, domain, page, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS change
FROM (SELECT ts, domain, page, rank FROM hourly_lists)
FULL JOIN earlier USING (ts, domain, page)
JOIN compared USING (ts)
