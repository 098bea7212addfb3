-- The songs of the artist documents as flat rows.
SELECT entry.album, artist, song.genre, song.title, song.track, entry.year, song.length,
       song.filename
FROM (SELECT artist, entry, unnest(entry.songs) AS song
      FROM (SELECT artist, unnest(albums) AS entry FROM artist_docs))
