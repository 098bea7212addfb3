SELECT tag, value, count(*) AS estimated_rows
FROM (SELECT artist, album, genre, title FROM flat_tags)
UNPIVOT (value FOR tag IN (artist, album, genre, title))
GROUP BY tag, value HAVING count(*) * 1000 >= (SELECT count(*) FROM flat_tags)
