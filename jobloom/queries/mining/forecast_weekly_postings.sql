WITH weekly AS (FROM {{weekly_postings}} WHERE week IS NOT NULL),
span AS (SELECT min(week) AS earliest, (max(week) - min(week)) // 7 AS history FROM weekly),
observed AS (
    SELECT source, role, (week - (SELECT earliest FROM span)) // 7 AS number, jobs_posted FROM weekly
    UNION ALL
    SELECT source, role, unnest(range((SELECT history FROM span))), 0 FROM (SELECT DISTINCT source, role FROM weekly)
), lines AS (
    SELECT source, role, regr_slope(posted, number) AS slope, regr_intercept(posted, number) AS intercept
    FROM (SELECT source, role, number, sum(jobs_posted) AS posted FROM observed GROUP BY ALL)
    WHERE number < (SELECT history FROM span)
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT source, role, (SELECT earliest FROM span) + 7 * number::INT AS week, slope,
    greatest(intercept + slope * number, 0) AS forecast
FROM (SELECT *, (SELECT history FROM span) + unnest(range(4)) AS number FROM lines)
