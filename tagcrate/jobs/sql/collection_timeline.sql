WITH dated AS (SELECT *, make_timestamp(epoch_us(scanned_at))::DATE AS seen FROM tag_changes),
days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM dated),
deciding AS (
    SELECT day, filename, artist, album, length, removed FROM days JOIN dated ON seen <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, filename ORDER BY scanned_at DESC, change_id DESC) = 1),
held AS (
    SELECT day, filename, artist, album, length FROM deciding WHERE NOT removed
    UNION ALL
    SELECT day, filename, artist, album, length
    FROM (FROM days, flat_tags) ANTI JOIN deciding USING (day, filename))
SELECT day, count(filename) AS raw_records, count(DISTINCT artist) AS artists,
       count(DISTINCT (artist, album)) FILTER (artist IS NOT NULL AND album IS NOT NULL) AS albums,
       sum(length)::BIGINT AS total_ms
FROM days LEFT JOIN held USING (day) GROUP BY day
