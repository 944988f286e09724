SELECT date, hour,
       count(*) FILTER (listed) AS rows_removed,
       coalesce(sum(page_view_count) FILTER (listed), 0)::BIGINT AS views_removed,
       count(*) FILTER (NOT listed) AS rows_left,
       coalesce(sum(page_view_count) FILTER (NOT listed), 0)::BIGINT AS views_left
FROM (SELECT *, EXISTS (FROM blacklist_entries AS b WHERE b.page = v.page) AS listed
      FROM main_page_view AS v)
GROUP BY ALL
