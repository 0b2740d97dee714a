-- The jobs of each standard role that are linked to each skill, ranked within the role.
SELECT role, skill_name, count(*) AS freq,
    row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, skill_name)::INT AS rank
FROM {{role_jobs}} JOIN {{links}} USING (job_id)
GROUP BY role, skill_name
