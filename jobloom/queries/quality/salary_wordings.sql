WITH worded AS (
    SELECT *, regexp_replace(lower(trim(regexp_replace(salary_raw, '[\t-\r\x85\pZ]+', ' ', 'g'))),
        '\d([\d.,]*\d)?', '#', 'g') AS wording
    FROM {{enriched}}
)
SELECT wording, salary_currency, salary_period, count(*) AS postings, count(*) - count(salary_min) AS unparsed,
    min(salary_min) AS lowest, max(salary_min) AS highest, min(salary_raw) AS example
FROM worded
WHERE wording <> ''
GROUP BY ALL
