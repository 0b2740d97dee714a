SELECT skill_name, job_count, (20000 * job_count + total) // nullif(2 * total, 0) / 100 AS pct_of_jobs
FROM (
    SELECT skill_name, count(DISTINCT job_id) AS job_count, (SELECT count(*) FROM jobs) AS total
    FROM job_skills GROUP BY skill_name
)
