WITH leaders AS (FROM {{role_top_skills}})
SELECT skill_name,
    max(if(role = 'Business Analyst', freq, 0)) AS business_analyst,
    max(if(role = 'Data Analyst', freq, 0)) AS data_analyst,
    max(if(role = 'Data Engineer', freq, 0)) AS data_engineer,
    max(if(role = 'Data Scientist', freq, 0)) AS data_scientist,
    max(if(role = 'Machine Learning', freq, 0)) AS machine_learning
FROM leaders
GROUP BY skill_name
HAVING count(*) >= 2
ORDER BY max(if(role = (SELECT min(role) FROM leaders), freq, 0)) DESC, skill_name
LIMIT 15
