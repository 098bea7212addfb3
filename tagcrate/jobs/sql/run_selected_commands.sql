WITH records AS (${tsv_records})
SELECT 1 AS position, 'stats' AS command, 1::BIGINT AS row_count
UNION ALL
SELECT 2, 'windowed-aggs', count(*)
FROM records WHERE track IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL
UNION ALL
SELECT 3, 'generate-json', count(*) FROM (SELECT DISTINCT artist FROM records)
