SELECT change_id, filename, albums.id AS ALBUM_ID, artists.id AS ARTIST_ID, genres.id AS GENRE_ID
FROM tag_changes changed
LEFT JOIN (SELECT DISTINCT md5(artist || album) AS id, album FROM flat_tags) albums
       ON albums.id = md5(changed.artist || changed.album)
LEFT JOIN (SELECT DISTINCT md5(artist) AS id FROM flat_tags) artists
       ON artists.id = md5(changed.artist)
LEFT JOIN (SELECT DISTINCT md5(genre) AS id FROM flat_tags) genres
       ON genres.id = md5(changed.genre)
WHERE NOT removed
