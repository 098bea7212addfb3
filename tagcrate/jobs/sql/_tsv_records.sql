-- The records of the scrape files as typed flat rows.
SELECT scrape_file, fields[1] AS album, fields[2] AS artist, fields[3] AS genre, fields[4] AS title,
       try_cast(regexp_extract(fields[5], '^[+-]?[0-9]+$') AS INT) AS track,
       try_cast(regexp_extract(fields[6], '^[+-]?[0-9]+$') AS INT) AS year,
       try_cast(regexp_extract(fields[7], '^[+-]?[0-9]+$') AS BIGINT) AS length,
       fields[8] AS filename
FROM (${tsv_fields})
