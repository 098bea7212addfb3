WITH entries AS (${reached}),
below AS (SELECT unnest(ancestors) AS folder_id, * FROM entries WHERE NOT is_dir)
SELECT folder.entry_id, len(folder.ancestors)::INT AS depth, count(below.entry_id) AS files,
       count(below.extension) AS audio_files,
       coalesce(sum(below.size_bytes), 0)::BIGINT AS total_bytes, max(below.modified_at) AS newest
FROM entries folder LEFT JOIN below ON folder_id = folder.entry_id
WHERE folder.is_dir GROUP BY 1, 2
