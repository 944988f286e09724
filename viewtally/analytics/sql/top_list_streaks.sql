WITH marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY domain, page ORDER BY ts)
              IS DISTINCT FROM ts - INTERVAL 1 HOUR AS opens
    FROM hourly_lists
), streaks AS (
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY domain, page ORDER BY ts) AS since
    FROM marked
)
SELECT domain, page, count(*)::INT AS hours_listed, min(rank) AS best_rank,
       max(date_diff('hour', since, ts) + 1)::INT AS longest_streak,
       first(since ORDER BY ts - since DESC, since) AS streak_start
FROM streaks
GROUP BY ALL
