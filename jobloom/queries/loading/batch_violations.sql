SELECT job_id, column_name, violation
FROM {{conformed}}, LATERAL (VALUES
    ('source', 'not_null', source IS NULL),
    ('source', 'too_long', length(source) > 20),
    ('title', 'too_long', length(title) > 300),
    ('title_normalized', 'too_long', length(title_normalized) > 300),
    ('company', 'too_long', length(company) > 200),
    ('location', 'too_long', length(location) > 200),
    ('salary_raw', 'too_long', length(salary_raw) > 200),
    ('search_query', 'too_long', length(search_query) > 200),
    ('search_location', 'too_long', length(search_location) > 200),
    ('city', 'too_long', length(city) > 100),
    ('salary_min', 'overflow', given_min IS NOT NULL AND salary_min IS NULL),
    ('salary_max', 'overflow', given_max IS NOT NULL AND salary_max IS NULL),
    ('date_posted', 'bad_date', date_posted IS NULL AND NOT regexp_full_match(given_date, '[\s\pZ]*(nan)?[\s\pZ]*')),
    ('scraped_at', 'bad_time', given_time IS NOT NULL AND scraped_at IS NULL)
) AS checks(column_name, violation, broken)
WHERE broken
