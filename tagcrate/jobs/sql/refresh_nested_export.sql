WITH touched AS (
    SELECT artist FROM flat_tags WHERE filename IN (SELECT filename FROM tag_changes)
    UNION
    SELECT artist FROM (${deciding}) WHERE NOT removed),
documents AS (
    SELECT artist, count(DISTINCT (CASE WHEN artist IS NOT NULL THEN album END, year)) AS albums,
           count(*) AS songs, sum(length)::BIGINT AS total_ms
    FROM (${merged}) GROUP BY artist)
SELECT *, EXISTS (FROM touched WHERE artist IS NOT DISTINCT FROM documents.artist) AS affected
FROM documents
