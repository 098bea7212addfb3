SELECT filename, title, album,
       CASE WHEN artist IN (SELECT artist FROM flat_tags) THEN md5(artist) END AS ARTIST_ID,
       CASE WHEN genre IN (SELECT genre FROM flat_tags) THEN md5(genre) END AS GENRE_ID
FROM (${doc_songs})
