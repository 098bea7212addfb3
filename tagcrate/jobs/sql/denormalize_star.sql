SELECT albums.name AS album, songs.* EXCLUDE (album)
FROM flat_tags songs
LEFT JOIN (SELECT DISTINCT md5(artist || album) AS id, album AS name FROM flat_tags) albums
       ON albums.id = md5(songs.artist || songs.album)
