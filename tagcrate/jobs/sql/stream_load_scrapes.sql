SELECT scrape_file, ${counts}, sum(length)::BIGINT AS total_ms
FROM (${tsv_records}) GROUP BY scrape_file
