WITH usable AS (
    SELECT *, lower(trim(artist, ' ')) AS artist_key, lower(trim(title, ' ')) AS title_key
    FROM flat_tags WHERE artist_key <> '' AND title_key <> '' AND length > 0)
SELECT song.filename, song.title, song.length, count(DISTINCT source.artist_key) AS candidates,
       min(abs(song.length - source.length)) AS length_gap,
       first(source.artist ORDER BY abs(song.length - source.length), source.artist)
           AS suggested_artist
FROM (FROM usable WHERE artist_key = 'various artists') song
LEFT JOIN (FROM usable WHERE artist_key <> 'various artists') source
  ON song.title_key = source.title_key AND abs(song.length - source.length) <= 2000
GROUP BY ALL
