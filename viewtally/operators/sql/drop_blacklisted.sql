SELECT * FROM dump_rows ANTI JOIN blacklist_domains USING (page)
