SELECT source, count(*) AS job_count FROM jobs GROUP BY ALL
