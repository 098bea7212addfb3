WITH numbers AS (
    SELECT artist, album, track, count(DISTINCT filename) AS files
    FROM flat_tags WHERE artist IS NOT NULL AND album IS NOT NULL AND track BETWEEN 1 AND 1000
    GROUP BY artist, album, track),
albums AS (
    SELECT artist, album, max(track) AS highest, list(track) AS present,
           coalesce(list(track ORDER BY track) FILTER (files > 1), []) AS repeated
    FROM numbers GROUP BY artist, album)
SELECT artist, album, highest,
       list_filter(generate_series(1, highest), lambda n: NOT list_contains(present, n))::INT[]
           AS missing,
       repeated
FROM albums WHERE len(present) < highest OR len(repeated) > 0
