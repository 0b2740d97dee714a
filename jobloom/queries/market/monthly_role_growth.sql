WITH dated AS (
    SELECT search_query AS role, city, date_trunc('month', scraped_at AT TIME ZONE 'UTC')::DATE AS month
    FROM jobs WHERE scraped_at IS NOT NULL AND city <> ''
), calendar AS (
    SELECT role, city,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month
    FROM (SELECT DISTINCT role, city FROM dated)
), filled AS (
    SELECT role, city, month, count(*) - 1 AS job_count FROM (FROM dated UNION ALL FROM calendar) GROUP BY ALL
)
SELECT *, lag(job_count) OVER (PARTITION BY role, city ORDER BY month) AS previous_count,
    100 * (job_count - previous_count) / nullif(previous_count, 0) AS growth_pct
FROM filled
