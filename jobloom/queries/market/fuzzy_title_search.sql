WITH phrases AS (SELECT unnest(['data analist', 'machine lerning engineer', 'bussiness analyst']) AS phrase),
words AS (
    SELECT content, '  ' || unnest(regexp_extract_all(lower(content), '[a-z0-9]+')) || ' ' AS word
    FROM (SELECT phrase AS content FROM phrases UNION SELECT title FROM jobs)
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY content) AS size
    FROM (SELECT DISTINCT content, substr(word, unnest(range(1, length(word) - 1)), 3) AS piece FROM words)
), scored AS (
    SELECT asked.content AS phrase, found.content AS title,
        count(*) / (asked.size + found.size - count(*)) AS similarity
    FROM pieces AS asked JOIN pieces AS found USING (piece)
    WHERE asked.content IN (FROM phrases)
    GROUP BY asked.content, found.content, asked.size, found.size
)
SELECT phrase, job_id, title, similarity FROM scored JOIN jobs USING (title) WHERE similarity >= 0.3
