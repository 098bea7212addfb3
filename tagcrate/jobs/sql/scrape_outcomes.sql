WITH last_reads AS (
    SELECT *, count(*) OVER (PARTITION BY entry_id) AS n FROM (${read_texts})
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY read_at DESC, read_id DESC) = 1)
SELECT entry_id, coalesce(n, 0) AS reads, read_id AS last_read_id,
       CASE WHEN read_id IS NULL THEN 'unread'
            WHEN modified_at > read_at THEN 'stale'
            WHEN frames IS NULL THEN 'no_tags'
            WHEN tlen IS NOT NULL OR isfinite(audio_seconds) THEN 'scraped'
            ELSE 'no_length' END AS outcome
FROM dir_entries LEFT JOIN last_reads USING (entry_id)
WHERE ${audio_extension} IS NOT NULL
