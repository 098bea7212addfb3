SELECT artist, album, year, nbrTracks, ${time_text} AS totalTime
FROM (SELECT artist, album, year, count(*) AS nbrTracks, sum(length) AS ms
      FROM (${doc_songs}) WHERE artist IS NOT NULL AND album IS NOT NULL
      GROUP BY artist, album, year)
