-- The lines of the JSON exports that are one whole object.
SELECT line_id, document
FROM (SELECT line_id, try_cast(line_text AS JSON) AS document FROM json_lines)
WHERE json_type(document) = 'OBJECT'
