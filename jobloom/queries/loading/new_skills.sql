SELECT skill_name, NULL::VARCHAR AS category, count(*) AS new_jobs
FROM (SELECT unnest(skills) AS skill_name FROM {{inserted}})
WHERE skill_name NOT IN (SELECT skill_name FROM skills)
GROUP BY skill_name
