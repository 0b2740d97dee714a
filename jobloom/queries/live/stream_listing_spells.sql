WITH gaps AS (
    SELECT job_id, seen_at,
        epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY job_id ORDER BY seen_at) AS gap
    FROM {{tidied}} WHERE title <> '' AND seen_at IS NOT NULL
)
SELECT job_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (gap > 1209600000000) OVER (PARTITION BY job_id ORDER BY seen_at) AS spell FROM gaps)
GROUP BY job_id, spell
