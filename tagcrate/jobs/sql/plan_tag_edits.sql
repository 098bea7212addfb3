-- Each stage is another job's statement, with the previous stage standing in for its input.
WITH sound AS (
    FROM (SELECT DISTINCT * FROM flat_tags) QUALIFY count(*) OVER (PARTITION BY filename) = 1),
spellings AS (WITH flat_tags AS (FROM sound) FROM (${artist_spelling_variants})),
respelt AS (
    SELECT sound.* REPLACE (coalesce(preferred, artist) AS artist)
    FROM sound LEFT JOIN spellings USING (artist)),
fillings AS (WITH flat_tags AS (FROM respelt) FROM (${fill_tags_from_album})),
filled AS (
    SELECT respelt.* REPLACE (fillings.genre AS genre, fillings.year AS year),
           md5(filename) || '/' || coalesce(repaired, filename) AS path
    FROM respelt JOIN fillings USING (filename)
    LEFT JOIN (${repair_garbled_filenames}) USING (filename)),
suggestions AS (
    WITH flat_tags AS (SELECT * REPLACE (path AS filename) FROM filled)
    SELECT filename AS path, suggested_title, suggested_track FROM (${tags_from_filename})),
compared AS (
    SELECT filename, unnest(['artist', 'genre', 'year', 'title', 'track']) AS tag,
           unnest([a.artist, a.genre, a.year::TEXT, a.title, a.track::TEXT]) AS old_value,
           unnest([b.artist, b.genre, b.year::TEXT, coalesce(suggested_title, b.title),
                   coalesce(suggested_track, b.track)::TEXT]) AS new_value
    FROM sound a JOIN filled b USING (filename) LEFT JOIN suggestions USING (path))
FROM compared WHERE old_value IS DISTINCT FROM new_value
