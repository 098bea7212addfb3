SELECT artist, album, count(*) FILTER (is_flat AND is_nested) AS in_both,
       count(*) FILTER (is_nested IS NULL) AS only_flat,
       count(*) FILTER (is_flat IS NULL) AS only_nested
FROM (SELECT DISTINCT artist, album, title, true AS is_flat FROM flat_tags)
FULL JOIN (SELECT DISTINCT artist, album, title, true AS is_nested FROM (${doc_songs}))
USING (artist, album, title)
WHERE artist IS NOT NULL AND album IS NOT NULL AND title IS NOT NULL
GROUP BY artist, album
