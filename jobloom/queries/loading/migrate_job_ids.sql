WITH digested AS (
    SELECT job_id AS old_job_id, md5(concat(source, title, company, location)) AS digest FROM jobs
), judged AS (
    SELECT *, old_job_id = digest[:12] AND digest[:20] NOT IN (SELECT job_id FROM jobs) AS moves FROM digested
)
SELECT old_job_id, if(moves, digest[:20], old_job_id) AS job_id, if(moves, 'migrated', 'kept') AS status,
    (SELECT count(DISTINCT skill_name) FROM job_skills WHERE job_skills.job_id = old_job_id) AS link_count
FROM judged
