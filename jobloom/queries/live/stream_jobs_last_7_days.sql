SELECT as_of, source, count(*) AS job_count
FROM (
    SELECT (scraped_at AT TIME ZONE 'UTC')::DATE + unnest(range(7))::INT AS as_of, source
    FROM jobs WHERE scraped_at IS NOT NULL
)
GROUP BY ALL
