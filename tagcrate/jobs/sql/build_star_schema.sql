SELECT title, track, year, length, filename,
       md5(artist || album) AS ALBUM_ID, md5(artist) AS ARTIST_ID, md5(genre) AS GENRE_ID
FROM flat_tags
