SELECT file_name, file_pos, salary_currency, salary_period FROM {{enriched}}
