SELECT read_id, entry_id, talb AS album, tpe1 AS artist, tcon AS genre, tit2 AS title,
       try_cast(regexp_extract(split_part(trck, '/', 1), '^[+-]?[0-9]+$') AS INT) AS track,
       try_cast(regexp_extract(split_part(tdrc, '-', 1), '^[+-]?[0-9]+$') AS INT) AS year,
       CASE WHEN tlen IS NULL THEN try_cast(trunc(audio_seconds * 1000) AS BIGINT)
            ELSE try_cast(regexp_extract(tlen, '^[+-]?[0-9]+$') AS BIGINT) END AS length
FROM (${read_texts}) WHERE frames IS NOT NULL
