WITH identities AS (
    SELECT DISTINCT coalesce(source, '') AS source, title, company, location FROM {{tidied}} WHERE title <> ''
)
SELECT digits, count(title) AS jobs,
    count(title) - count(DISTINCT left(md5(source || title || company || location), digits)) AS lost
FROM (VALUES (6), (8), (10), (12), (16), (20)) AS lengths (digits) LEFT JOIN identities ON true
GROUP BY digits
