SELECT skill_name, freq FROM {{role_skill_counts}} WHERE role = 'data analyst' AND rank <= 25
