SELECT date, hour, file_name, 'https://dumps.example/views/' || source_path AS url, report_name,
       file_name NOT IN (SELECT file_name FROM file_track) AS needs_load,
       report_name NOT IN (SELECT file_name FROM report_files) AS needs_report
FROM requested
