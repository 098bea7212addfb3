SELECT trackCount, count(*) AS numberOfAlbums
FROM (SELECT count(*) AS trackCount
      FROM flat_tags GROUP BY artist, CASE WHEN artist IS NOT NULL THEN album END)
GROUP BY trackCount
