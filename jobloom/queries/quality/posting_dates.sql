WITH dated AS (
    SELECT *,
        lower(trim(regexp_replace(given_date, '[\t-\r\x85\pZ]+', ' ', 'g'))) AS wording,
        CASE WHEN wording IN ('today', 'posted today', 'just posted') THEN 0
            ELSE try_cast(regexp_extract(wording, '^(?:posted )?(\d{1,3})\+? days? ago$', 1) AS INT) END AS age,
        (scraped_at AT TIME ZONE 'UTC')::DATE AS seen_on,
        coalesce(date_posted, seen_on - age) AS posted_on
    FROM {{conformed}}
)
SELECT job_id, source, posted_on,
    CASE WHEN posted_on IS NULL THEN 'unknown'
        WHEN date_posted IS NOT NULL THEN 'stated'
        WHEN contains(wording, '+') THEN 'at_latest' ELSE 'relative' END AS basis,
    (seen_on - posted_on)::INT AS days_unseen
FROM dated
