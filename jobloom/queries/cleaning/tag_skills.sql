SELECT file_name, file_pos, coalesce(array_to_string(skills, ', '), '') AS skills, len(skills)::INT AS skills_count
FROM {{enriched}}
