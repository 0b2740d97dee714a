SELECT date_trunc('week', seen_at AT TIME ZONE 'UTC')::DATE AS week, source, search_query AS role,
    count(*) AS sightings, count(DISTINCT job_id) AS job_count
FROM {{tidied}}
WHERE title <> ''
GROUP BY ALL
