SELECT date, hour FROM requested WHERE report_name NOT IN (SELECT file_name FROM report_files)
