SELECT file_name, value FROM download_dump WHERE regexp_full_match(file_name, '[^/]*/part-00000[^/]*')
