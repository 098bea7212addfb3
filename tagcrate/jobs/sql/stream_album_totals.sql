SELECT artist, album, count(*) AS songs, sum(length)::BIGINT AS total_ms
FROM (${merged}) WHERE artist IS NOT NULL AND album IS NOT NULL GROUP BY artist, album
