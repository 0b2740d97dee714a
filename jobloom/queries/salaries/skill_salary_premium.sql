WITH every_skill AS (
    SELECT job_id, experience_level, salary_min::DOUBLE AS pay,
        unnest((SELECT list(DISTINCT skill_name) FROM {{links}})) AS skill_name
    FROM jobs WHERE salary_currency = 'INR' AND salary_min > 0
)
SELECT experience_level, skill_name,
    count(linked) AS jobs_with, count(*) - count(linked) AS jobs_without,
    quantile_cont(pay, 0.5) FILTER (linked) AS median_with,
    quantile_cont(pay, 0.5) FILTER (linked IS NULL) AS median_without,
    median_with / median_without AS pay_ratio
FROM every_skill LEFT JOIN (SELECT *, true AS linked FROM {{links}}) USING (job_id, skill_name)
GROUP BY experience_level, skill_name
HAVING jobs_with >= 5 AND jobs_without >= 5
