WITH pages AS (
    SELECT domain, page, sum(views) AS views,
           CASE WHEN regexp_full_match(page, '([^%]|%[0-9A-Fa-f]{2})*')
                THEN TRY(url_decode(page)) END AS decoded
    FROM hourly
    GROUP BY domain, page
)
SELECT domain, nfc_normalize(replace(coalesce(decoded, page), ' ', '_')) AS title,
       count(*)::INT AS spellings, sum(views)::BIGINT AS views
FROM pages
GROUP BY ALL
