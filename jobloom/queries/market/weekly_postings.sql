SELECT date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week, source, search_query AS role,
    count(*) AS jobs_posted
FROM jobs
GROUP BY ALL
