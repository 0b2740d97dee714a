SELECT concat_ws(',', if(grouping(month) = 0, 'month', NULL), if(grouping(role) = 0, 'role', NULL),
        if(grouping(city) = 0, 'city', NULL),
        if(grouping(experience_level) = 0, 'experience_level', NULL)) AS sliced_by,
    month, role, city, experience_level, count(*) AS job_count, count(salary_min) AS salaried,
    avg(salary_min) AS avg_salary, count(DISTINCT company) AS companies
FROM (SELECT *, date_trunc('month', scraped_at AT TIME ZONE 'UTC')::DATE AS month, search_query AS role FROM jobs)
GROUP BY CUBE (month, role, city, experience_level)
HAVING count(*) > 0
