"""Analytical queries over the warehouse: skills, salaries, companies, locations and trends."""
