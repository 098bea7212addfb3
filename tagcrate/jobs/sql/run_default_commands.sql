WITH records AS (${tsv_records}),
sizes AS (
    SELECT count(*) AS size
    FROM records GROUP BY artist, CASE WHEN artist IS NOT NULL THEN album END)
SELECT 1 AS position, 'collection_stats' AS report, 1::BIGINT AS row_count
UNION ALL
SELECT 2, 'star_preview',
       least(5, count(DISTINCT artist)) + least(5, count(DISTINCT genre)) + least(5, count(*))
       + least(5, count(DISTINCT (artist, album)) FILTER (album IS NOT NULL))
FROM records
UNION ALL
SELECT 3, 'validate_tags', count(*) FROM (SELECT unnest(${broken_rules}) FROM records)
UNION ALL
SELECT 4, 'album_track_counts', count(*) FROM sizes
UNION ALL
SELECT 5, 'album_size_histogram', count(DISTINCT size) FROM sizes
UNION ALL
SELECT 6, 'album_running_times', count(*)
FROM records WHERE track IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL
