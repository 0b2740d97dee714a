SELECT file_name, file_pos, title, company, location, title_normalized FROM {{tidied}} WHERE title <> ''
