SELECT role, salary_currency, count(*) AS job_count,
    quantile_cont(salary_min::DOUBLE, 0.5) AS median_min, quantile_cont(salary_max::DOUBLE, 0.5) AS median_max
FROM {{role_jobs}}
WHERE salary_min IS NOT NULL
GROUP BY ALL
