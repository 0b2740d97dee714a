SELECT job_id,
    was.salary_min AS old_salary_min, now.salary_min AS new_salary_min,
    was.salary_max AS old_salary_max, now.salary_max AS new_salary_max,
    was.salary_currency AS old_currency, now.salary_currency AS new_currency,
    was.experience_level AS old_level, now.experience_level AS new_level,
    CASE WHEN old_salary_min > 0 AND old_currency = new_currency AND old_currency <> ''
        THEN (new_salary_min - old_salary_min)::DOUBLE / old_salary_min::DOUBLE END AS pay_change
FROM jobs AS was JOIN {{conformed}} AS now USING (job_id)
WHERE old_salary_min IS DISTINCT FROM new_salary_min OR old_salary_max IS DISTINCT FROM new_salary_max
    OR old_currency IS DISTINCT FROM new_currency OR old_level IS DISTINCT FROM new_level
