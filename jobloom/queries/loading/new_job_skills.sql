SELECT job_id, unnest(skills) AS skill_name FROM {{inserted}}
EXCEPT
SELECT job_id, skill_name FROM job_skills
