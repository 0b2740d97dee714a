SELECT role, experience_level, skill_a, skill_b, count(*) AS co_count, total_jobs
FROM (SELECT *, count(*) OVER (PARTITION BY role, experience_level) AS total_jobs FROM {{role_jobs}})
JOIN {{links}} AS one(job_id, skill_a) USING (job_id)
JOIN {{links}} AS other(job_id, skill_b) USING (job_id)
WHERE skill_a < skill_b
GROUP BY role, experience_level, skill_a, skill_b, total_jobs
QUALIFY row_number() OVER (PARTITION BY role, experience_level ORDER BY co_count DESC, skill_a, skill_b) = 1
