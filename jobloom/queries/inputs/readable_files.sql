-- The JSON files that hold one whole object, with their postings as a list.
SELECT file_name, arrived_at, envelope, json_extract(envelope, '$.jobs[*]') AS postings
FROM (SELECT *, try_cast(body AS JSON) AS envelope FROM raw_files WHERE ends_with(file_name, '.json'))
WHERE json_type(envelope) = 'OBJECT'
