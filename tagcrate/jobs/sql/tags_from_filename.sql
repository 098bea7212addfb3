WITH files AS (
    SELECT filename, bool_or(coalesce(trim(title, ' '), '') = '') AS no_title,
           bool_or(track IS NULL AND artist IS NOT NULL AND album IS NOT NULL) AS no_track,
           regexp_extract(regexp_replace(string_split(filename, '/')[-1], '\.[^.]*$', ''),
                          '(?s)^(?:([0-9]{1,3})[ ._-]+)?(.*)', ['number', 'name']) AS stem
    FROM flat_tags GROUP BY filename)
SELECT filename, CASE WHEN no_title THEN nullif(stem.name, '') END AS suggested_title,
       CASE WHEN no_track THEN nullif(try_cast(stem.number AS INT), 0) END AS suggested_track
FROM files WHERE no_title OR no_track
