SELECT date, hour, domain,
       row_number() OVER (
           PARTITION BY date, hour, domain
           ORDER BY total_page_count DESC NULLS LAST, page NULLS LAST)::INT AS rank,
       page, total_page_count
FROM stored_totals ANTI JOIN blacklist_entries USING (page)
QUALIFY rank <= 25
