SELECT file_name, file_pos,
    posting ->> 'source' AS source,
    posting ->> 'title' AS title,
    posting ->> 'company' AS company,
    posting ->> 'location' AS location,
    posting ->> 'date_posted' AS date_posted,
    posting ->> 'job_url' AS job_url,
    posting ->> 'description' AS description,
    posting ->> 'salary_raw' AS salary_raw,
    posting ->> 'search_query' AS search_query,
    posting ->> 'search_location' AS search_location,
    posting ->> 'scraped_at' AS scraped_at
FROM (SELECT file_name, unnest(range(len(postings))) AS file_pos, unnest(postings) AS posting FROM {{readable_files}})
