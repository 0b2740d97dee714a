-- The statistics of loading each raw file by itself, without the run ids, which are arbitrary.
WITH raw_postings AS MATERIALIZED (FROM {{read_raw_dir}}),
added AS MATERIALIZED (FROM {{inserted}}),
links AS (
    FROM (SELECT file_name, job_id, unnest(skills) AS skill_name FROM added)
    ANTI JOIN job_skills USING (job_id, skill_name)
), cleaned AS (
    SELECT file_name, count(DISTINCT job_id) AS job_count,
        first([source, search_query, search_location] ORDER BY file_pos) AS first_search
    FROM {{tidied}} WHERE title <> '' GROUP BY file_name
)
SELECT file_name,
    coalesce(first_search, ['', '', ''])[1] AS source,
    coalesce(first_search, ['', '', ''])[2] AS query,
    coalesce(first_search, ['', '', ''])[3] AS location,
    coalesce(job_count, 0) AS total_scraped,
    coalesce(new_jobs, 0) AS inserted,
    total_scraped - inserted AS skipped,
    coalesce(new_links, 0) AS skills_inserted
FROM {{readable_files}}
LEFT JOIN cleaned USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS new_jobs FROM added GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS new_links FROM links GROUP BY ALL) USING (file_name)
