SELECT artist, album, year, count(*) AS songs, sum(copies - 1)::BIGINT AS dropped,
       sum(length)::BIGINT AS total_ms
FROM (SELECT *, count(*) AS copies FROM (${doc_songs}) GROUP BY ALL)
GROUP BY artist, album, year
