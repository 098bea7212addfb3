WITH last_reads AS (
    SELECT *, try_cast(split_part(trck, '/', 1) AS INT) AS number,
           try_cast(split_part(trck, '/', 2) AS INT) AS total
    FROM (${read_texts})
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY read_at DESC, read_id DESC) = 1)
SELECT tpe1 AS artist, talb AS album, tpos AS disc, max(total) AS declared,
       count(DISTINCT number)::INT AS present, max(total) = count(DISTINCT number) AS complete
FROM last_reads
WHERE tpe1 IS NOT NULL AND talb IS NOT NULL AND regexp_full_match(trck, '[0-9]{1,4}/[0-9]{1,4}')
  AND number BETWEEN 1 AND total
GROUP BY tpe1, talb, tpos
