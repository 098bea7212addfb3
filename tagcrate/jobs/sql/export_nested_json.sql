SELECT *, count(DISTINCT (album, year)) OVER (PARTITION BY artist) AS doc_albums,
       count(*) OVER (PARTITION BY artist, album, year) AS entry_songs
FROM (SELECT * REPLACE (CASE WHEN artist IS NOT NULL THEN album END AS album) FROM flat_tags)
