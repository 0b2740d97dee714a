SELECT file_name, file_pos, salary_min, salary_max FROM {{enriched}}
