-- The lines of the scrape files that are records, with their unwrapped fields.
SELECT line_id, scrape_file, line_text,
       list_transform(
           regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
           lambda field: nullif(
               CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"')
                    THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
FROM tsv_lines
WHERE regexp_matches(line_text, '[^ \t]')
  AND string_split(line_text, chr(9))
      <> ['album', 'artist', 'genre', 'title', 'track', 'year', 'length', 'filename']
