SELECT salary_min, salary_max, salary_currency, experience_level, city, title_normalized
FROM jobs
WHERE contains(lower(title_normalized), 'engineer') AND salary_min IS NOT NULL
