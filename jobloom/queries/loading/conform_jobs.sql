SELECT job_id, source, title, title_normalized, company, location, city, date_posted, job_url, salary_raw,
    salary_min, salary_max, salary_currency, salary_period, experience_level, description, search_query,
    search_location, scraped_at
FROM {{conformed}}
