SELECT job_id, is_new, source, title, company, city, date_posted, job_url, salary_min, salary_max,
    salary_currency, experience_level, scraped_at, created_at, skills
FROM {{loaded_jobs}}
