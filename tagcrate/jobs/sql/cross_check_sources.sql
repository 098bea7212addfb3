WITH fresh AS (
    SELECT DISTINCT * EXCLUDE (scrape_file) FROM (${tsv_records}) WHERE filename IS NOT NULL),
loaded AS (
    SELECT DISTINCT nullif(album, '') AS album, nullif(artist, '') AS artist,
           nullif(genre, '') AS genre, nullif(title, '') AS title, track, year, length, filename
    FROM flat_tags
    WHERE regexp_extract(filename, '/([^/]*)/', 1)
          IN (SELECT regexp_extract(filename, '/([^/]*)/', 1) FROM fresh)),
differing AS (
    SELECT DISTINCT filename
    FROM ((FROM fresh EXCEPT FROM loaded) UNION ALL (FROM loaded EXCEPT FROM fresh))),
counted AS (
    SELECT filename,
           (SELECT count(*) FROM loaded WHERE filename = differing.filename) AS old_versions,
           (SELECT count(*) FROM fresh WHERE filename = differing.filename) AS new_versions
    FROM differing)
SELECT filename,
       CASE WHEN old_versions = 0 THEN 'added' WHEN new_versions = 0 THEN 'missing'
            ELSE 'changed' END AS status,
       old_versions, new_versions
FROM counted
