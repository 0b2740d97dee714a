SELECT row_number() OVER (ORDER BY count(*) DESC, title_normalized)::INT AS rank, title_normalized AS role,
    count(*) AS job_count
FROM jobs
WHERE title_normalized <> ''
GROUP BY title_normalized
QUALIFY rank <= 20
