-- The first postings with the warehouse's types; the values before conversion are kept as given_*.
SELECT * REPLACE (
        try_cast(regexp_extract(date_posted, '^\d{4}-\d\d-\d\d') AS DATE) AS date_posted,
        seen_at AS scraped_at,
        try_cast(salary_min::VARCHAR AS DECIMAL(15, 2)) AS salary_min,
        try_cast(salary_max::VARCHAR AS DECIMAL(15, 2)) AS salary_max,
        coalesce(description, '')[:10000] AS description),
    date_posted AS given_date, scraped_at AS given_time, salary_min AS given_min, salary_max AS given_max
FROM {{first_postings}}
