SELECT *, CASE WHEN rank <= 5 THEN 1 WHEN rank <= 15 THEN 2 ELSE 3 END AS tier
FROM (
    SELECT 'overall' AS scope, row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS rank, *
    FROM {{skill_demand}}
    UNION ALL
    SELECT role, rank, skill_name, freq, NULL FROM {{role_skill_counts}} WHERE role = 'data engineer'
)
WHERE rank <= 25
