SELECT company, count(*) AS open_roles, coalesce(string_agg(DISTINCT city, '|' ORDER BY city), '') AS cities,
    round(avg(salary_min)::DECIMAL(24, 7))::BIGINT AS avg_min_salary
FROM jobs
WHERE company <> ''
GROUP BY ALL
