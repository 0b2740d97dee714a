SELECT title_normalized AS role, experience_level, city, count(*) AS job_count,
    round(avg(salary_min)::DECIMAL(24, 7))::BIGINT AS avg_salary_min,
    round(avg(salary_max)::DECIMAL(24, 7))::BIGINT AS avg_salary_max,
    round(quantile_cont(salary_min::DECIMAL(18, 4), 0.5))::BIGINT AS median_salary,
    salary_currency
FROM jobs
WHERE salary_min IS NOT NULL
GROUP BY ALL
