WITH datasets AS (
    SELECT DISTINCT 'artists' AS dataset, md5(artist) AS id, artist AS name
    FROM flat_tags WHERE artist IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'albums', md5(artist || album), album FROM flat_tags WHERE album IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'genres', md5(genre), genre FROM flat_tags WHERE genre IS NOT NULL
    UNION ALL
    SELECT 'songs', filename, title FROM flat_tags)
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY name NULLS FIRST, id NULLS FIRST)::INT
           AS position,
       id, name
FROM datasets QUALIFY position <= 5
