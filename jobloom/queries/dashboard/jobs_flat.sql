SELECT job_id, source, title, title_normalized, company, location, city, date_posted, experience_level,
    salary_min, salary_max, salary_currency, salary_period, search_query,
    (scraped_at AT TIME ZONE 'UTC')::DATE AS scraped_date,
    (SELECT string_agg(skill_name, ', ' ORDER BY skill_name) FROM {{links}} WHERE job_id = jobs.job_id) AS skills
FROM jobs
