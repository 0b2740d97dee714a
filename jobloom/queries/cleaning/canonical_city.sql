SELECT file_name, file_pos, city FROM {{enriched}}
