-- Texts are respelt for DuckDB's ASCII word boundaries as in enriched.sql.
WITH book AS (
    SELECT rule_set, row_number() OVER (PARTITION BY rule_set ORDER BY rule_id)::INT AS position, label, regex
    FROM match_rules
    WHERE rule_set IN ('skill', 'level', 'city')
), texts AS (
    SELECT job_id, unnest(['skill', 'level', 'city']) AS rule_set, unnest(list_transform(
        [description, title || ' ' || coalesce(description, ''), location],
        lambda part: regexp_replace(regexp_replace(regexp_replace(lower(part),
            '[\v\x85\pZ]', ' ', 'g'), '[^[:ascii:]\PL]', '_', 'g'), '\pM', '_', 'g'))) AS text
    FROM jobs
), hits AS (
    SELECT rule_set, position,
        rule_set = 'skill' OR position = min(position) OVER (PARTITION BY job_id, rule_set) AS decides
    FROM texts JOIN book USING (rule_set)
    WHERE regexp_matches(text, regex)
)
SELECT rule_set, position, label, regex, count(decides) AS matched, count(*) FILTER (decides) AS decided
FROM book LEFT JOIN hits USING (rule_set, position)
GROUP BY ALL
