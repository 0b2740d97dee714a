SELECT company, count(*) AS open_roles, count(*) FILTER (city = 'Bengaluru') AS roles_in_city,
    (SELECT count(*) FROM jobs WHERE city = 'Bengaluru') AS city_jobs
FROM jobs
WHERE company <> ''
GROUP BY company
HAVING open_roles >= 3 AND roles_in_city > 0
