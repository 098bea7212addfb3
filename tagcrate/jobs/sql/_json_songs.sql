-- The songs of the JSON exports as typed flat rows.
SELECT line_id, entry ->> 'album' AS album, artist, song ->> 'genre' AS genre,
       song ->> 'title' AS title,
       try_cast(regexp_extract(song ->> 'track', '^[+-]?[0-9]+$') AS INT) AS track,
       try_cast(regexp_extract(entry ->> 'year', '^[+-]?[0-9]+$') AS INT) AS year,
       try_cast(regexp_extract(song ->> 'length', '^[+-]?[0-9]+$') AS BIGINT) AS length,
       song ->> 'filename' AS filename
FROM (SELECT line_id, artist, entry, unnest(json_extract(entry, '$.songs[*]')) AS song
      FROM (SELECT line_id, document ->> 'artist' AS artist,
                   unnest(json_extract(document, '$.albums[*]')) AS entry
            FROM (${json_documents})))
