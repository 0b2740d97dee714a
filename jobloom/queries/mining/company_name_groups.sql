WITH RECURSIVE names AS (
    SELECT company, count(*) AS open_roles, coalesce(array_to_string(list_filter(
        regexp_extract_all(lower(company), '[a-z0-9]+'), lambda word: word NOT IN ('pvt', 'ltd')), ''), '') AS key
    FROM jobs WHERE company <> '' GROUP BY company
), linked AS (
    SELECT one.company AS origin, other.company AS target
    FROM names AS one JOIN names AS other
        ON (one.key = other.key AND one.key <> '')
        OR (least(length(one.key), length(other.key)) >= 8 AND levenshtein(one.key, other.key) = 1)
), reachable(company, variant) AS (
    SELECT company, company FROM names
    UNION
    SELECT company, target FROM reachable JOIN linked ON origin = variant
)
SELECT own.company, own.open_roles, first(variant ORDER BY others.open_roles DESC, variant) AS group_name,
    sum(others.open_roles)::BIGINT AS group_roles
FROM reachable JOIN names AS own USING (company) JOIN names AS others ON others.company = variant
GROUP BY ALL
