-- The five standard views in Spark SQL, as a catalog stores them. {db} stands for the published database.

CREATE OR REPLACE VIEW {db}.v_skill_demand AS
SELECT skill_name, job_count,
    CAST(round(try_divide(CAST(100 * job_count AS DECIMAL(20, 0)), (SELECT count(*) FROM {db}.jobs)), 2) AS DOUBLE)
        AS pct_of_jobs
FROM (SELECT skill_name, count(DISTINCT job_id) AS job_count FROM {db}.job_skills GROUP BY skill_name)
ORDER BY job_count DESC, skill_name;

-- Amounts are counted and then ranked within bands, so that no task holds all the salaries of a cell.
CREATE OR REPLACE VIEW {db}.v_salary_by_role AS
WITH amounts AS (
    SELECT struct(title_normalized AS role, experience_level, city, salary_currency) AS cell,
        floor(signum(salary_min) * sqrt(abs(salary_min))) AS band, salary_min AS amount,
        count(*) AS copies, sum(salary_max) AS upper_sum, count(salary_max) AS uppers
    FROM {db}.jobs WHERE salary_min IS NOT NULL GROUP BY ALL
), bands AS (
    SELECT cell, band, sum(sum(copies)) OVER (PARTITION BY cell ORDER BY band) - sum(copies) AS below,
        sum(sum(copies)) OVER (PARTITION BY cell) AS total
    FROM amounts GROUP BY cell, band
), ranked AS (
    SELECT *, below + sum(copies) OVER (PARTITION BY cell, band ORDER BY amount) AS reached
    FROM amounts JOIN bands USING (cell, band)
)
SELECT cell.role, cell.experience_level, cell.city, sum(copies) AS job_count,
    CAST(round(CAST(sum(amount * copies) AS DECIMAL(25, 2)) / sum(copies)) AS BIGINT) AS avg_salary_min,
    CAST(round(try_divide(CAST(sum(upper_sum) AS DECIMAL(25, 2)), sum(uppers))) AS BIGINT) AS avg_salary_max,
    CAST(round((min(amount) FILTER (WHERE 2 * reached >= total) + min(amount) FILTER (WHERE 2 * reached > total)) / 2)
        AS BIGINT) AS median_salary,
    cell.salary_currency
FROM ranked GROUP BY cell
ORDER BY median_salary DESC, role, experience_level, city, salary_currency;

CREATE OR REPLACE VIEW {db}.v_jobs_over_time AS
SELECT trunc(date_from_unix_date(CAST(floor(unix_seconds(scraped_at) / 86400) AS INT)), 'week') AS week,
    source, search_query AS role, count(*) AS jobs_posted
FROM {db}.jobs GROUP BY ALL
ORDER BY week NULLS LAST, source, role;

CREATE OR REPLACE VIEW {db}.v_location_heatmap AS
SELECT city, count(*) AS job_count, CAST(round(try_divide(sum(salary_min), count(salary_min))) AS BIGINT) AS avg_salary
FROM {db}.jobs WHERE city <> '' GROUP BY city
ORDER BY job_count DESC, city;

CREATE OR REPLACE VIEW {db}.v_top_companies AS
SELECT company, sum(jobs) AS open_roles, array_join(sort_array(collect_list(city)), '|') AS cities,
    CAST(round(try_divide(CAST(sum(pay) AS DECIMAL(25, 2)), sum(salaried))) AS BIGINT) AS avg_min_salary
FROM (
    SELECT company, city, count(*) AS jobs, sum(salary_min) AS pay, count(salary_min) AS salaried
    FROM {db}.jobs WHERE company <> '' GROUP BY company, city
) GROUP BY company
ORDER BY open_roles DESC, company
