SELECT DISTINCT md5(artist) AS ARTIST_ID, artist AS ARTIST FROM flat_tags WHERE artist IS NOT NULL
