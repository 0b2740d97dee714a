SELECT job_id, salary_min,
    '₹' || if(salary_min >= 100000,
        round_even(salary_min / 100000, 0)::BIGINT || 'L',
        format('{:,}', trunc(salary_min)::BIGINT)) AS label
FROM jobs
WHERE salary_min IS NOT NULL
