SELECT artist, album, md5(artist || album) AS ALBUM_ID,
       count(*) OVER (PARTITION BY artist || album) AS pairs, count(*) AS row_count,
       md5(artist || chr(31) || album) AS safe_id
FROM flat_tags WHERE artist IS NOT NULL AND album IS NOT NULL
GROUP BY artist, album QUALIFY pairs > 1
