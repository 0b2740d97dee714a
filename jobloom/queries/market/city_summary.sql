SELECT city, count(*) AS job_count, round(avg(salary_min)::DECIMAL(24, 7))::BIGINT AS avg_salary
FROM jobs
WHERE city <> ''
GROUP BY ALL
