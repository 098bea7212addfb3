SELECT album, artist, genre, title, track, year, length, filename, change_id, scanned_at
FROM (${deciding}) WHERE NOT removed
