WITH jobs AS MATERIALIZED (FROM {{conformed}}),
job_skills AS (SELECT job_id, unnest(skills) AS skill_name FROM jobs),
sizes(name, kind, rows_after) AS (
    SELECT 'jobs', 'table', count(*) FROM jobs
    UNION ALL SELECT 'job_skills', 'table', count(*) FROM job_skills
    UNION ALL SELECT 'skills', 'table', count(DISTINCT skill_name) FROM job_skills
    UNION ALL SELECT 'scrape_runs', 'table', 1
    UNION ALL SELECT 'v_skill_demand', 'view', count(*) FROM {{skill_demand}}
    UNION ALL SELECT 'v_salary_by_role', 'view', count(*) FROM {{salary_cells}}
    UNION ALL SELECT 'v_jobs_over_time', 'view', count(*) FROM {{weekly_postings}}
    UNION ALL SELECT 'v_location_heatmap', 'view', count(*) FROM {{city_summary}}
    UNION ALL SELECT 'v_top_companies', 'view', count(*) FROM {{company_summary}}
)
SELECT name, kind, 0::BIGINT AS rows_before, rows_after FROM sizes
