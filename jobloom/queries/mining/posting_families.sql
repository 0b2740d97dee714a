-- Each id spreads along the links to all larger ids that it can reach; the smallest reaches its whole family.
WITH RECURSIVE listings AS (SELECT DISTINCT job_id, job_url FROM {{tidied}} WHERE title <> ''),
spokes AS (
    SELECT job_id, min(job_id) OVER (PARTITION BY job_url) AS hub
    FROM listings
    WHERE regexp_matches(job_url, '[^\t-\r\x85\pZ]')
), linked(origin, target) AS (
    SELECT job_id, hub FROM spokes UNION SELECT hub, job_id FROM spokes
), reached(job_id, relative) AS (
    SELECT DISTINCT job_id, job_id FROM listings
    UNION
    SELECT target, relative FROM reached JOIN linked ON origin = job_id WHERE relative < target
)
SELECT job_id, min(relative) AS family_id, count(*) OVER (PARTITION BY min(relative)) AS family_size
FROM reached
GROUP BY job_id
