WITH records AS (
    SELECT * REPLACE (try_cast(regexp_extract(track, '^[+-]?[0-9]+$') AS INT) AS track,
                      try_cast(regexp_extract(year, '^[+-]?[0-9]+$') AS INT) AS year,
                      try_cast(regexp_extract(length, '^[+-]?[0-9]+$') AS BIGINT) AS length)
    FROM (${scrape_to_csv}))
SELECT artist, album, year, songs, ${time_text} AS totalTime, flagged
FROM (SELECT artist, album, year, count(*) AS songs, sum(length) AS ms,
             count(*) FILTER (len(${broken_rules}) > 0) AS flagged
      FROM records WHERE artist IS NOT NULL AND album IS NOT NULL
      GROUP BY artist, album, year)
