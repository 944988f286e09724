WITH gaps AS (
    SELECT ts + INTERVAL 1 HOUR AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end
    FROM ledger
    QUALIFY gap_start < gap_end
)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end)::INT AS missing_hours,
       (count(*) FILTER (malformed_lines = 0))::INT AS loadable_hours,
       (count(*) FILTER (malformed_lines > 0))::INT AS malformed_hours,
       (missing_hours - count(ts))::INT AS absent_hours
FROM gaps LEFT JOIN source_dumps ON ts >= gap_start AND ts < gap_end
GROUP BY gap_start, gap_end
