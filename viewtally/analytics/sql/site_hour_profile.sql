WITH sited AS (
    SELECT *, isodow(ts) > 5 AS weekend,
           array_to_string(list_filter(
               string_split(domain, '.'), lambda part, n: n = 1 OR part <> 'm'), '.') AS site
    FROM loaded_hourly
), slots AS (
    SELECT isodow(ts) > 5 AS weekend, hour, count(*)::INT AS loaded_hours FROM ledger GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT site) FROM sited)) AS site FROM slots
)
SELECT site, weekend, hour, loaded_hours, coalesce(sum(views), 0) / loaded_hours AS mean_views,
       sum(CASE WHEN site <> domain THEN views ELSE 0 END) / sum(views) AS mobile_share
FROM grid LEFT JOIN sited USING (site, weekend, hour)
GROUP BY site, weekend, hour, loaded_hours
