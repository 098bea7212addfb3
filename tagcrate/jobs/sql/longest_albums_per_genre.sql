SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY ms DESC, artist, album)::INT AS position,
       artist, album, songs, ms AS total_ms, ${time_text} AS totalTime
FROM (SELECT genre, artist, album, count(*) AS songs, sum(length)::BIGINT AS ms
      FROM flat_tags
      WHERE genre IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL AND length IS NOT NULL
      GROUP BY genre, artist, album)
QUALIFY position <= 5
