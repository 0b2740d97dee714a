WITH dated AS (
    SELECT job_id, date_trunc('month', scraped_at AT TIME ZONE 'UTC')::DATE AS month,
        count(*) OVER (PARTITION BY month) AS total
    FROM jobs WHERE scraped_at IS NOT NULL
), monthly AS (
    SELECT month, skill_name, count(*) AS job_count, count(*) / total AS share,
        row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, skill_name)::INT AS rank
    FROM dated JOIN {{links}} USING (job_id)
    GROUP BY month, skill_name, total
)
SELECT monthly.*, earlier.share AS previous_share, earlier.rank AS previous_rank
FROM monthly LEFT JOIN monthly AS earlier
    ON earlier.skill_name = monthly.skill_name AND earlier.month + INTERVAL 1 MONTH = monthly.month
