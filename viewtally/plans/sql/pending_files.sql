SELECT file_name, date, hour, 'https://dumps.example/views/' || source_path AS url
FROM requested ANTI JOIN file_track USING (file_name)
