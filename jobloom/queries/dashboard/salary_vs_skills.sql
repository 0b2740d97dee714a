SELECT job_id, salary_min, salary_currency,
    (SELECT count(*) FROM job_skills WHERE job_id = jobs.job_id) AS skills_count
FROM jobs
WHERE salary_min IS NOT NULL
