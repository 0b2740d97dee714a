SELECT date_trunc('week', ran_at AT TIME ZONE 'UTC')::DATE AS week, source, query, count(*) AS runs,
    count(*) FILTER (coalesce(inserted, 0) = 0) AS dry_runs,
    coalesce(sum(total_scraped), 0)::BIGINT AS total_scraped,
    coalesce(sum(inserted), 0)::BIGINT AS inserted,
    coalesce(sum(skipped), 0)::BIGINT AS skipped,
    coalesce(sum(inserted), 0) / nullif(sum(total_scraped), 0) AS new_share
FROM scrape_runs
GROUP BY ALL
