-- The entries reached from a root, with their paths and the folders above them.
WITH RECURSIVE reached AS (
    SELECT *, '/' || entry_name AS path, []::BIGINT[] AS ancestors
    FROM dir_entries WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, path || '/' || child.entry_name, list_append(ancestors, reached.entry_id)
    FROM reached JOIN dir_entries child ON child.parent_id = reached.entry_id
    WHERE reached.is_dir)
SELECT *, ${audio_extension} AS extension FROM reached
