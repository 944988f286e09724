SELECT date, hour, domain, page, total_page_count FROM stored_totals
