SELECT DISTINCT md5(artist || album) AS ALBUM_ID, album AS ALBUM
FROM flat_tags WHERE album IS NOT NULL
