-- Frequent sets grow one skill at a time, carrying the jobs that hold them.
WITH RECURSIVE needed AS (SELECT greatest(5, ceil(count(*) / 50)) AS at_least, count(*) AS total FROM jobs),
holders AS (
    SELECT skill_name, list(job_id) AS job_ids FROM {{links}} SEMI JOIN jobs USING (job_id)
    GROUP BY skill_name HAVING count(*) >= (SELECT at_least FROM needed)
), frequent(names, job_ids) AS (
    SELECT [skill_name], job_ids FROM holders
    UNION ALL
    SELECT list_append(names, skill_name), list_intersect(frequent.job_ids, holders.job_ids) AS common
    FROM frequent JOIN holders ON skill_name > names[-1]
    WHERE len(common) >= (SELECT at_least FROM needed)
)
SELECT array_to_string(names, ', ') AS skill_set, len(names)::INT AS set_size, len(job_ids) AS job_count,
    len(job_ids) / (SELECT total FROM needed) AS support
FROM frequent
WHERE len(names) >= 2
