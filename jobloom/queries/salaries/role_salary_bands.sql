WITH cells AS (FROM {{salary_by_role}} WHERE role IS NOT NULL),
bands AS (
    SELECT coalesce(array_to_string(list_transform(
            regexp_extract_all(role, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])), ''), '')[:30] AS role_label,
        avg(avg_salary_min) AS band_min, avg(avg_salary_max) AS band_max,
        quantile_cont(median_salary::DOUBLE, 0.5) AS median_salary
    FROM cells
    WHERE role IN (SELECT role FROM cells GROUP BY role ORDER BY sum(job_count) DESC, role LIMIT 12)
    GROUP BY role_label
)
SELECT *, row_number() OVER (ORDER BY median_salary, role_label)::INT AS rank FROM bands
