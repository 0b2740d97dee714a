WITH sliced AS (
    SELECT job_id, count(*) OVER () AS total_jobs
    FROM jobs
    WHERE (scraped_at AT TIME ZONE 'UTC')::DATE BETWEEN '2025-01-01' AND '2025-05-31'
        AND contains(lower(title_normalized), 'data')
        AND city IN ('Bengaluru', 'Hyderabad', 'Mumbai', 'Remote')
        AND experience_level IN ('Entry Level', 'Junior (1–3 yrs)', 'Mid Level (3–6 yrs)')
)
SELECT skill_name, count(*) AS job_count, total_jobs,
    (20000 * count(*) + total_jobs) // nullif(2 * total_jobs, 0) / 100 AS pct_of_jobs
FROM sliced JOIN {{links}} USING (job_id)
GROUP BY skill_name, total_jobs
