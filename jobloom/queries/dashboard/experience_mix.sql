SELECT experience_level, count(*) AS job_count, count(*) / (SELECT count(*) FROM jobs) AS share
FROM jobs
GROUP BY experience_level
