WITH leading_links AS (
    FROM {{links}} SEMI JOIN (
        SELECT skill_name FROM {{links}} GROUP BY skill_name ORDER BY count(*) DESC, skill_name LIMIT 15
    ) USING (skill_name)
)
SELECT skill_a, skill_b, count(*) AS co_count
FROM leading_links AS one(job_id, skill_a) JOIN leading_links AS other(job_id, skill_b) USING (job_id)
WHERE skill_a < skill_b
GROUP BY ALL
