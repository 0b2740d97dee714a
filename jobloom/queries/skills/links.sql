-- Every stored link, once.
SELECT DISTINCT job_id, skill_name FROM job_skills
