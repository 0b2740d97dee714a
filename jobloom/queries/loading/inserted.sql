-- The conformed postings whose job is not stored.
SELECT * FROM {{conformed}} WHERE job_id NOT IN (SELECT job_id FROM jobs)
