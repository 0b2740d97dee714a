FROM {{skill_demand}} ORDER BY job_count DESC, skill_name LIMIT 30
