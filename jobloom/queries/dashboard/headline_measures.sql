SELECT count(*) AS total_jobs, avg(salary_min) AS avg_salary,
    count(salary_min) / nullif(count(*), 0) AS salary_coverage,
    (SELECT skill_name FROM job_skills GROUP BY skill_name ORDER BY count(*) DESC, skill_name LIMIT 1) AS top_skill,
    count(*) FILTER ((scraped_at AT TIME ZONE 'UTC')::DATE BETWEEN '2025-06-22' AND '2025-06-28') AS jobs_last_7_days
FROM jobs
