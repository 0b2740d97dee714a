SELECT file_name, file_pos, experience_level FROM {{enriched}} WHERE title <> ''
