FROM {{salary_cells}} WHERE job_count >= 5
