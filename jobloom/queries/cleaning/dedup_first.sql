SELECT job_id, file_name, file_pos, count(*) OVER (PARTITION BY job_id) AS copies
FROM {{tidied}}
WHERE title <> ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY file_name, file_pos) = 1
