SELECT count(*) AS total_jobs, count(DISTINCT company) AS companies, count(DISTINCT city) AS cities,
    count(DISTINCT source) AS sources, round(avg(salary_min)::DECIMAL(24, 7))::BIGINT AS avg_salary,
    min(scraped_on) AS first_scraped, max(scraped_on) AS last_scraped
FROM (SELECT *, (scraped_at AT TIME ZONE 'UTC')::DATE AS scraped_on FROM jobs)
