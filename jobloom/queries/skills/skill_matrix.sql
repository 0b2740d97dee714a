WITH pairs AS (FROM {{skill_pairs}}),
axis AS (SELECT list(DISTINCT name) AS names FROM (SELECT unnest([skill_a, skill_b]) AS name FROM pairs)),
grid AS (SELECT row_skill, unnest(names) AS column_skill FROM (SELECT unnest(names) AS row_skill, names FROM axis))
SELECT row_skill, column_skill, coalesce(co_count, 0) AS co_count, row_skill > column_skill AS shown
FROM grid LEFT JOIN pairs ON skill_a = least(row_skill, column_skill) AND skill_b = greatest(row_skill, column_skill)
