WITH firsts AS (
    SELECT domain, page, min(date) AS first_date, min(day) AS first_day FROM daily GROUP BY ALL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY domain, first_date) AS cohort_pages FROM firsts
)
SELECT domain, first_date, (day - first_day)::INT AS days_since, cohort_pages,
       count(*) AS active_pages, sum(views)::BIGINT AS views, count(*) / cohort_pages AS retention
FROM daily JOIN cohorts USING (domain, page)
GROUP BY domain, first_date, days_since, cohort_pages
