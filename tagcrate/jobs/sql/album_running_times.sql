WITH songs AS (
    SELECT md5(artist || album) AS ALBUM_ID, title, track,
           sum(track) OVER (PARTITION BY artist || album) AS total,
           [length, sum(length) OVER (PARTITION BY artist || album ORDER BY track)] AS times
    FROM flat_tags WHERE track IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL)
SELECT ALBUM_ID, title, track || '/' || total AS fmtTrack, texts[1] AS fmtLength,
       texts[2] AS fmtRunningTime
FROM (SELECT *, list_transform(times, lambda ms: ${time_text}) AS texts FROM songs)
