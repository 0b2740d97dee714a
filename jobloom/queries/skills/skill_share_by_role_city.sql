SELECT role, city, skill_name, count(*) AS job_count, total_jobs,
    (20000 * count(*) + total_jobs) // nullif(2 * total_jobs, 0) / 100 AS pct_of_jobs
FROM (SELECT *, count(*) OVER (PARTITION BY role, city) AS total_jobs FROM {{role_jobs}} WHERE city <> '')
JOIN {{links}} USING (job_id)
GROUP BY role, city, skill_name, total_jobs
