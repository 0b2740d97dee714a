WITH batch AS MATERIALIZED (SELECT *, job_id NOT IN (SELECT job_id FROM jobs) AS is_new FROM {{first_postings}}),
links AS (SELECT job_id, unnest(skills) FROM batch WHERE is_new EXCEPT SELECT job_id, skill_name FROM job_skills)
SELECT '20251015_000000' AS run_id,
    if(count(*) = 0, '', first(source ORDER BY file_name, file_pos)) AS source,
    if(count(*) = 0, '', first(search_query ORDER BY file_name, file_pos)) AS query,
    if(count(*) = 0, '', first(search_location ORDER BY file_name, file_pos)) AS location,
    count(*) AS total_scraped, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS skipped,
    (SELECT count(*) FROM links) AS skills_inserted, TIMESTAMPTZ '2025-10-15 00:00:00+00' AS ran_at
FROM batch
