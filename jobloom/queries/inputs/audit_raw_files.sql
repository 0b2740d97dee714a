WITH counted AS (
    SELECT file_name, try_cast(envelope ->> 'total_jobs' AS BIGINT) AS declared, len(postings) AS listed,
        len(list_filter(postings, lambda posting:
            regexp_full_match(coalesce(json_extract_string(posting, 'title'), ''), '[\t-\r\x85\pZ]*'))) AS untitled
    FROM {{readable_files}}
)
SELECT file_name,
    CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
        WHEN listed IS NULL THEN 'unreadable'
        WHEN listed = 0 THEN 'no_jobs'
        WHEN declared IS DISTINCT FROM listed THEN 'miscount' ELSE 'ok' END AS status,
    declared, listed, untitled
FROM raw_files LEFT JOIN counted USING (file_name)
