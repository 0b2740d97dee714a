SELECT skill_name, count(DISTINCT job_id) AS job_count, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM (SELECT job_id, seen_at, unnest(skills) AS skill_name FROM {{enriched}} WHERE title <> '')
GROUP BY ALL
