-- The first titled posting of every job.
SELECT * FROM {{enriched}}
WHERE title <> ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY file_name, file_pos) = 1
