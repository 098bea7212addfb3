WITH seen AS (
    SELECT artist, album, genre, NULL::BIGINT AS change_id FROM flat_tags
    UNION ALL
    SELECT artist, album, genre, change_id FROM tag_changes WHERE NOT removed),
pairs AS (
    SELECT 'artists' AS dataset, md5(artist) AS id, artist AS name, change_id FROM seen
    UNION ALL SELECT 'albums', md5(artist || album), album, change_id FROM seen
    UNION ALL SELECT 'genres', md5(genre), genre, change_id FROM seen)
SELECT dataset, id, name, CASE WHEN count(change_id) = count(*) THEN min(change_id) END AS added_by
FROM pairs WHERE id IS NOT NULL GROUP BY dataset, id, name
