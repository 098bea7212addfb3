SELECT artist, album, min(scanned_at) AS first_seen, count(DISTINCT filename) AS files,
       artist NOT IN (SELECT artist FROM flat_tags WHERE artist IS NOT NULL) AS new_artist
FROM tag_changes ANTI JOIN flat_tags USING (artist, album)
WHERE NOT removed AND artist IS NOT NULL AND album IS NOT NULL
GROUP BY artist, album
