-- The flat table after all changes.
SELECT *, NULL::BIGINT AS change_id
FROM flat_tags WHERE filename NOT IN (SELECT filename FROM tag_changes)
UNION ALL
SELECT album, artist, genre, title, track, year, length, filename, change_id
FROM (${deciding}) WHERE NOT removed
