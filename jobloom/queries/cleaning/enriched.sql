-- Every tidied posting with its salary, skills, level and city. DuckDB's \b and \s know only ASCII,
-- so texts are searched with other letters written '_' and other white space written ' '.
WITH searchable AS (
    SELECT *, list_transform(
        [coalesce(description, ''), title || ' ' || coalesce(description, ''), location, coalesce(salary_raw, '')],
        lambda part: regexp_replace(regexp_replace(regexp_replace(lower(part),
            '[\v\x85\pZ]', ' ', 'g'), '[^[:ascii:]\PL]', '_', 'g'), '\pM', '_', 'g')) AS parts
    FROM {{tidied}}
), matched AS (
    SELECT *, parts[4] AS pay,
        regexp_replace(coalesce(salary_raw, ''), '[\v\x85\pZ]', ' ', 'g') AS pay_as_written,
        regexp_extract(pay, '([\d.]+)\s*[-–to]+\s*([\d.]+)\s*lpa', ['low', 'high']) AS lakh_range,
        regexp_extract(pay, '(([\d.]+))\s*lpa', ['low', 'high']) AS lakh_value,
        regexp_extract(pay_as_written, '([\d,]+(?:\.\d+)?)\s*(?:-|–|to)\s*[₹$£]?\s*([\d,]+(?:\.\d+)?)', ['low', 'high'])
            AS plain_range,
        regexp_extract(pay_as_written, '(([\d,]+(?:\.\d+)?))', ['low', 'high']) AS plain_value
    FROM searchable
), classified AS (
    SELECT *,
        list_filter([lakh_range, lakh_value, plain_range, plain_value], lambda form: form.low <> '')[1] AS figures,
        CASE WHEN regexp_matches(pay, '₹|inr|lpa') THEN 'INR'
            WHEN regexp_matches(pay, '\$|usd') THEN 'USD'
            WHEN regexp_matches(pay, '£|gbp') THEN 'GBP' ELSE '' END AS salary_currency,
        CASE WHEN pay = '' THEN ''
            WHEN lakh_value.low <> '' THEN 'annual'
            WHEN regexp_matches(pay, '\bper\s+hour\b|/hr\b|hourly') THEN 'hourly'
            WHEN regexp_matches(pay, '\bper\s+month\b|/mo\b|monthly|p\.m\.') THEN 'monthly'
            ELSE 'annual' END AS salary_period,
        CASE WHEN lakh_value.low <> '' THEN 100000
            WHEN salary_period = 'hourly' THEN 2080
            WHEN salary_period = 'monthly' THEN 12 ELSE 1 END AS factor
    FROM matched
)
SELECT * EXCLUDE (parts, pay, pay_as_written, lakh_range, lakh_value, plain_range, plain_value, figures, factor)
        REPLACE (coalesce(salary_raw, '') AS salary_raw),
    try_cast(replace(figures.low, ',', '') AS DOUBLE) * factor AS salary_min,
    try_cast(replace(figures.high, ',', '') AS DOUBLE) * factor AS salary_max,
    coalesce((SELECT list_sort(list(DISTINCT label)) FROM match_rules
        WHERE rule_set = 'skill' AND regexp_matches(parts[1], regex)), []) AS skills,
    coalesce((SELECT arg_min(label, rule_id) FROM match_rules
        WHERE rule_set = 'level' AND regexp_matches(parts[2], regex)), 'Not specified') AS experience_level,
    coalesce((SELECT arg_min(label, rule_id) FROM match_rules
        WHERE rule_set = 'city' AND regexp_matches(parts[3], regex)), trim(split_part(location, ',', 1))) AS city
FROM classified
