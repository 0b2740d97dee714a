-- Files are ordered by their arrival first, so that takes the place of their name.
WITH raw_postings AS (
    SELECT posting.* REPLACE ((arrived_at, file_name) AS file_name)
    FROM {{read_raw_dir}} AS posting JOIN raw_files USING (file_name)
)
SELECT job_id, source, title, company, city, job_url, salary_min, salary_max, experience_level, scraped_at, skills
FROM {{loaded_jobs}}
WHERE is_new
