WITH sighted AS (SELECT job_id, max(seen_at) AS seen_at FROM {{tidied}} WHERE title <> '' GROUP BY job_id),
dated AS (SELECT job_id, greatest(scraped_at, seen_at) AS last_seen FROM jobs LEFT JOIN sighted USING (job_id))
SELECT job_id, if(last_seen < TIMESTAMPTZ '2025-01-01 00:00:00+00', 'archived', 'live') AS status, last_seen,
    (SELECT count(DISTINCT skill_name) FROM job_skills WHERE job_skills.job_id = dated.job_id) AS link_count
FROM dated
