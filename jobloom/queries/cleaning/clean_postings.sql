SELECT file_name, file_pos, source, title, company, location, date_posted, job_url, description, salary_raw,
    search_query, search_location, scraped_at, title_normalized, salary_min, salary_max, salary_currency,
    salary_period, coalesce(array_to_string(skills, ', '), '') AS skills, len(skills)::INT AS skills_count,
    experience_level, city, job_id
FROM {{first_postings}}
