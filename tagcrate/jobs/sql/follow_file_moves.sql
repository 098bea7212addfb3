WITH RECURSIVE moves AS (
    SELECT DISTINCT change_id, scanned_at, moved_from, filename
    FROM tag_changes WHERE NOT removed AND moved_from IS NOT NULL),
successors AS (
    SELECT move.change_id AS last_id, later.change_id AS next_id, later.filename AS next_name
    FROM moves move JOIN moves later
      ON later.moved_from = move.filename
     AND (later.scanned_at, later.change_id) > (move.scanned_at, move.change_id)
    QUALIFY row_number() OVER (PARTITION BY last_id ORDER BY later.scanned_at, next_id) = 1),
chains AS (
    SELECT change_id, moved_from, change_id AS last_id, filename, 1::BIGINT AS hop FROM moves
    UNION ALL
    SELECT change_id, moved_from, next_id, next_name, hop + 1
    FROM chains JOIN successors USING (last_id))
SELECT change_id, moved_from, arg_max(filename, hop) AS final_filename, max(hop) AS hops
FROM chains GROUP BY change_id, moved_from
