SELECT DISTINCT change_id, unnest(${broken_rules}) AS rule, filename, scanned_at
FROM tag_changes WHERE NOT removed
