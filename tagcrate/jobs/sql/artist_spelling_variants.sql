WITH spelt AS (
    SELECT artist, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ') AS match_key
    FROM flat_tags GROUP BY artist)
SELECT artist,
       first_value(artist) OVER (PARTITION BY match_key ORDER BY row_count DESC, artist)
           AS preferred,
       row_count, count(*) OVER (PARTITION BY match_key) AS spellings
FROM spelt WHERE match_key <> '' QUALIFY spellings > 1
