SELECT * FROM main_page_view
SEMI JOIN file_track USING (date, hour)
SEMI JOIN requested USING (date, hour)
