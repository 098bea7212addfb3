WITH songs AS (
    SELECT lower(trim(artist, ' ')) AS artist_key, lower(trim(title, ' ')) AS title_key,
           length, filename
    FROM flat_tags WHERE artist_key <> '' AND title_key <> '' AND length > 0),
spaced AS (
    SELECT *, length - lag(length) OVER (PARTITION BY artist_key, title_key ORDER BY length) AS gap
    FROM songs),
grouped AS (
    SELECT *, count(*) FILTER (gap > 2000) OVER (PARTITION BY artist_key, title_key ORDER BY length)
                  AS number
    FROM spaced)
SELECT artist_key, title_key, min(length) AS min_length, max(length) AS max_length,
       count(DISTINCT filename) AS files, min(filename) AS first_filename
FROM grouped GROUP BY artist_key, title_key, number HAVING files > 1
