WITH marked AS (
    SELECT *, title <> '' AND row_number() OVER (PARTITION BY job_id, title = '' ORDER BY file_name, file_pos) = 1
        AS survives
    FROM {{enriched}}
)
SELECT source, search_query, count(*) AS raw_rows,
    count(*) FILTER (title = '') AS blank_titles,
    count(*) FILTER (title <> '' AND NOT survives) AS duplicates,
    count(*) FILTER (survives) AS kept,
    count(salary_min) FILTER (survives) AS with_salary,
    count(*) FILTER (survives AND salary_min IS NULL AND salary_raw <> '') AS unparsed_salary,
    count(*) FILTER (survives AND len(skills) > 0) AS with_skills,
    count(*) FILTER (survives AND experience_level <> 'Not specified') AS with_level
FROM marked
GROUP BY ALL
