-- Every row of raw_postings with tidied text, its job id and its time, if that is readable.
WITH spaced AS (
    SELECT * REPLACE (
        trim(regexp_replace(coalesce(title, ''), '[\t-\r\x85\pZ]+', ' ', 'g')) AS title,
        trim(regexp_replace(coalesce(company, ''), '[\t-\r\x85\pZ]+', ' ', 'g')) AS company,
        trim(regexp_replace(coalesce(location, ''), '[\t-\r\x85\pZ]+', ' ', 'g')) AS location)
    FROM raw_postings
), cased AS (
    SELECT * REPLACE (coalesce(list_aggregate(list_transform(
        regexp_extract_all(title, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), 'string_agg', ''), '') AS title)
    FROM spaced
)
SELECT *,
    trim(regexp_replace(lower(title), '[^a-z0-9 /]', '', 'g')) AS title_normalized,
    md5(coalesce(source, '') || title || company || location)[:12] AS job_id,
    CASE WHEN regexp_full_match(scraped_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(scraped_at || '+00' AS TIMESTAMPTZ) END AS seen_at
FROM cased
