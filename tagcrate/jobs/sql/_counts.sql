-- The three collection counts, as aggregates.
count(*) AS raw_records,
count(DISTINCT artist) AS artists,
count(DISTINCT (artist, album)) FILTER (artist IS NOT NULL AND album IS NOT NULL) AS albums
