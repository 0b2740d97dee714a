"""End-to-end jobs that read inputs and write outputs: scrape, ETL, analyze and maintenance."""
