-- Every job after raw_postings has been loaded, with the names that it is linked to.
WITH added AS MATERIALIZED (FROM {{inserted}}),
all_jobs AS (
    SELECT *, false AS is_new FROM jobs
    UNION ALL BY NAME
    SELECT * EXCLUDE (skills), TIMESTAMPTZ '2025-10-15 00:00:00+00' AS created_at, true AS is_new FROM added
), linked AS (
    SELECT job_id, string_agg(skill_name, ', ' ORDER BY skill_name) AS names, count(*) AS links
    FROM (FROM job_skills UNION SELECT job_id, unnest(skills) FROM added)
    GROUP BY job_id
)
SELECT all_jobs.*, coalesce(names, '') AS skills, coalesce(links, 0) AS link_count
FROM all_jobs LEFT JOIN linked USING (job_id)
