SELECT * EXCLUDE (cities) FROM {{company_summary}} ORDER BY open_roles DESC, company LIMIT 20
