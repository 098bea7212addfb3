SELECT artist AS ARTIST, CASE WHEN artist IS NOT NULL THEN album END AS ALBUM, count(*) AS count
FROM flat_tags GROUP BY 1, 2
