WITH paused AS (
    SELECT *, epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER (
                  PARTITION BY scanner_id ORDER BY scanned_at)) > 1800000000 AS opens
    FROM (SELECT DISTINCT * FROM tag_changes)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY scanner_id ORDER BY scanned_at) AS number
    FROM paused)
SELECT scanner_id, min(scanned_at) AS started_at, max(scanned_at) AS ended_at, count(*) AS changes,
       count(*) FILTER (removed) AS removals,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(scanned_at) > 3600000000) AS late_changes
FROM numbered GROUP BY scanner_id, number
