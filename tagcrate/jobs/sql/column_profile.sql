WITH cells AS (
    SELECT column_name, value, value IS NULL AS is_null,
           CASE WHEN column_name IN ('track', 'year', 'length') THEN try_cast(value AS BIGINT)
                ELSE length(value) END AS size
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flat_tags)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (album, artist, genre, title, track, year, length, filename)))
SELECT column_name, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values, min(size) AS smallest, max(size) AS largest
FROM (SELECT unnest(['album', 'artist', 'genre', 'title', 'track', 'year', 'length', 'filename'])
                 AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
