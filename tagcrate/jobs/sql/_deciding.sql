-- The latest change of each file.
SELECT * FROM tag_changes
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY scanned_at DESC, change_id DESC) = 1
