SELECT move.change_id, move.moved_from, move.filename, min(removal.change_id) AS removal_id,
       CASE WHEN removal_id IS NULL THEN 'copy' ELSE 'move' END AS verdict
FROM tag_changes move LEFT JOIN tag_changes removal
  ON removal.removed AND removal.filename = move.moved_from
 AND abs(epoch_us(removal.scanned_at) - epoch_us(move.scanned_at)) <= 600000000
WHERE NOT move.removed AND move.moved_from IS NOT NULL
GROUP BY move.change_id, move.moved_from, move.filename
