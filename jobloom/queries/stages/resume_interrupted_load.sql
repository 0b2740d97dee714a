WITH run AS MATERIALIZED (FROM {{log_run}}),
sizes(table_name, rows_before, rows_after) AS (
    SELECT 'jobs', count(*), count(*) + (SELECT inserted FROM run) FROM jobs
    UNION ALL
    SELECT 'job_skills', count(*), count(DISTINCT (job_id, skill_name)) + (SELECT skills_inserted FROM run)
    FROM job_skills
    UNION ALL
    SELECT 'skills', count(*), count(*) + (SELECT count(*) FROM {{new_skills}}) FROM skills
    UNION ALL
    SELECT 'scrape_runs', count(*), count(*) + 1 FROM scrape_runs
)
SELECT table_name, rows_before, rows_after, rows_after AS distinct_keys, inserted, skipped
FROM sizes LEFT JOIN run ON table_name = 'scrape_runs'
