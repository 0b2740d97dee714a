SELECT job_id, experience_level, salary_raw, salary_min, salary_currency,
    if(salary_min::DOUBLE < whisker_low, 'low', 'high') AS side
FROM jobs JOIN {{salary_box_stats}} USING (experience_level)
WHERE salary_min::DOUBLE NOT BETWEEN whisker_low AND whisker_high
