WITH compared AS (
    SELECT *, removed OR lag(removed, 1, true) OVER in_time
              OR tags IS DISTINCT FROM lag(tags) OVER in_time AS ends_period
    FROM (SELECT DISTINCT *, [album, artist, genre, title, track::VARCHAR, year::VARCHAR,
                              length::VARCHAR] AS tags
          FROM tag_changes)
    WINDOW in_time AS (PARTITION BY filename ORDER BY scanned_at, change_id)),
periods AS (
    SELECT *,
           lead(scanned_at) OVER (PARTITION BY filename ORDER BY scanned_at, change_id) AS valid_to
    FROM compared WHERE ends_period)
SELECT change_id,
       row_number() OVER (PARTITION BY filename ORDER BY scanned_at, change_id)::INT AS version,
       scanned_at AS valid_from, valid_to,
       album, artist, genre, title, track, year, length, filename
FROM periods WHERE NOT removed
