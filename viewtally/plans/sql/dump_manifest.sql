SELECT date, hour, file_name, 'https://dumps.example/views/' || source_path AS url FROM requested
