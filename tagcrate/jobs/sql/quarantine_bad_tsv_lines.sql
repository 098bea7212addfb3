WITH checked AS (
    SELECT *, list_transform(fields, lambda field: regexp_extract(field, '^[+-]?[0-9]+$')) AS digits
    FROM (${tsv_fields}))
SELECT line_id, scrape_file,
       CASE WHEN NOT regexp_full_match(line_text || chr(9), '(("([^"]|"")*"|[^"\t]*)\t)+')
                THEN 'quoting'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN fields[5] IS NOT NULL AND try_cast(digits[5] AS INT) IS NULL THEN 'bad_track'
            WHEN fields[6] IS NOT NULL AND try_cast(digits[6] AS INT) IS NULL THEN 'bad_year'
            WHEN fields[7] IS NOT NULL AND try_cast(digits[7] AS BIGINT) IS NULL THEN 'bad_length'
            WHEN fields[8] IS NULL THEN 'no_filename' END AS reason
FROM checked WHERE reason IS NOT NULL
