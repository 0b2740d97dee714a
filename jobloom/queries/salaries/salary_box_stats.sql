WITH paid AS (
    SELECT experience_level, salary_min::DECIMAL(18, 5) AS pay, list_position(
        ['Entry Level', 'Junior (1–3 yrs)', 'Mid Level (3–6 yrs)', 'Senior (6+ yrs)', 'Management', 'Not specified'],
        experience_level) AS level_order
    FROM jobs WHERE salary_min IS NOT NULL
), boxes AS (
    SELECT experience_level, quantile_cont(pay, 0.25) AS low, quantile_cont(pay, 0.5) AS middle,
        quantile_cont(pay, 0.75) AS high
    FROM paid WHERE level_order IS NOT NULL GROUP BY ALL
)
SELECT experience_level, level_order, count(*) AS job_count,
    least(low, min(pay) FILTER (pay >= low - 1.5 * (high - low)::DECIMAL(24, 5)))::DOUBLE AS whisker_low,
    low::DOUBLE AS q1, middle::DOUBLE AS median_salary, high::DOUBLE AS q3,
    greatest(high, max(pay) FILTER (pay <= high + 1.5 * (high - low)::DECIMAL(24, 5)))::DOUBLE AS whisker_high
FROM paid JOIN boxes USING (experience_level)
GROUP BY experience_level, level_order, low, middle, high
