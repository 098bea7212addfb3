SELECT entry_id, path, extension, size_bytes, modified_at
FROM (${reached}) WHERE extension IS NOT NULL
