WITH titles AS (
    SELECT *, count(*) OVER (PARTITION BY artist, album) AS size
    FROM (SELECT DISTINCT artist, album, lower(trim(title, ' ')) AS name FROM flat_tags
          WHERE artist IS NOT NULL AND album IS NOT NULL AND name <> '')
    QUALIFY size >= 5)
SELECT a.artist AS artist_a, a.album AS album_a, b.artist AS artist_b, b.album AS album_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM titles a JOIN titles b
  ON a.name = b.name AND (a.artist < b.artist OR (a.artist = b.artist AND a.album < b.album))
GROUP BY a.artist, a.album, b.artist, b.album, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
