SELECT *, CASE WHEN rank <= 3 THEN 1 WHEN rank <= 6 THEN 2 ELSE 3 END AS tier
FROM (
    SELECT row_number() OVER (ORDER BY avg(salary_min) DESC, city)::INT AS rank, city,
        avg(salary_min) AS avg_salary, count(salary_min) AS job_count
    FROM jobs WHERE city <> '' GROUP BY city HAVING job_count >= 3
)
WHERE rank <= 10
