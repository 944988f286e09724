WITH dates AS (
    SELECT date, strptime(date::VARCHAR, '%Y%m%d')::DATE AS day, count(*) AS row_count,
           count(DISTINCT (domain, page)) AS pages,
           coalesce(sum(page_view_count), 0)::BIGINT AS views
    FROM main_page_view
    GROUP BY date
)
SELECT date, CASE WHEN max(day) OVER () - day < 7 THEN 'hourly' ELSE 'archive' END AS tier,
       CASE tier WHEN 'hourly' THEN row_count ELSE pages END AS stored_rows, views
FROM dates
