SELECT nullif(album, '') AS album, nullif(artist, '') AS artist, nullif(genre, '') AS genre,
       nullif(title, '') AS title, track, year, length, nullif(filename, '') AS filename
FROM flat_tags
