WITH searchable AS (
    SELECT job_id, regexp_replace(regexp_replace(lower(description),
        '[\v\x85\pZ]', ' ', 'g'), '[^[:ascii:]\PL]|\pM', '_', 'g') AS description
    FROM jobs
), found AS (
    SELECT job_id, label AS skill_name
    FROM searchable JOIN match_rules ON rule_set = 'skill' AND regexp_matches(description, regex)
), removable AS (
    SELECT job_id, skill_name FROM job_skills JOIN jobs USING (job_id) WHERE length(coalesce(description, '')) < 10000
)
SELECT *, 'added' AS change FROM (FROM found EXCEPT FROM job_skills)
UNION ALL
SELECT *, 'removed' FROM (FROM removable EXCEPT FROM found)
