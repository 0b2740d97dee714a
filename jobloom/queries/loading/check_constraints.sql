WITH stored AS (
    SELECT 'jobs' AS table_name, ['job_id'] AS key_columns, to_json(jobs) AS cells FROM jobs
    UNION ALL SELECT 'job_skills', ['job_id', 'skill_name'], to_json(job_skills) FROM job_skills
    UNION ALL SELECT 'skills', ['skill_name'], to_json(skills) FROM skills
    UNION ALL SELECT 'scrape_runs', ['run_id'], to_json(scrape_runs) FROM scrape_runs
), keyed AS (
    SELECT *, list_transform(key_columns, lambda name: json_extract_string(cells, name)) AS key_values,
        array_to_string(list_transform(key_values, lambda part: coalesce(part, '')), '|') AS row_key
    FROM stored
), cell AS (
    SELECT *, json_extract_string(cells, column_name) AS content
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM keyed)
), limits(column_name, longest) AS (
    VALUES ('salary_currency', 10), ('job_id', 20), ('source', 20), ('salary_period', 20), ('run_id', 30),
        ('experience_level', 50), ('category', 50), ('city', 100), ('skill_name', 100), ('company', 200),
        ('location', 200), ('salary_raw', 200), ('search_query', 200), ('search_location', 200), ('query', 200),
        ('title', 300), ('title_normalized', 300)
)
SELECT table_name, column_name, 'too_long' AS violation, row_key
FROM cell JOIN limits USING (column_name) WHERE length(content) > longest
UNION
SELECT table_name, column_name, 'not_null', row_key FROM cell
WHERE content IS NULL
    AND (list_contains(key_columns, column_name) OR (table_name = 'jobs' AND column_name IN ('source', 'title')))
UNION
SELECT table_name, key_columns[1], 'unique', row_key FROM keyed WHERE list_count(key_values) = len(key_values)
GROUP BY table_name, key_columns, key_values, row_key HAVING count(*) > 1
UNION
SELECT table_name, column_name, 'foreign_key', row_key FROM cell
WHERE table_name = 'job_skills' AND content IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cell AS parent
    WHERE parent.table_name IN ('jobs', 'skills')
        AND parent.column_name = cell.column_name AND parent.content = cell.content)
