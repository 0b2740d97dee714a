SELECT title_normalized AS role, lower(company) AS company_key, city, count(*) AS job_count,
    count(DISTINCT source) AS source_count,
    first(job_id ORDER BY scraped_at NULLS LAST, job_id) AS first_job_id,
    first(source ORDER BY scraped_at NULLS LAST, job_id) AS first_source
FROM jobs
WHERE title_normalized <> '' AND company <> '' AND city <> ''
GROUP BY ALL
HAVING source_count >= 2
