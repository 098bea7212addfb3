WITH rules AS (
    SELECT rule_id, rule_kind, min_value, max_value, lower(tag_name) AS checked,
           lower(conditional_on) AS given, lower(anti_conditional_on) AS needed,
           ['album', 'artist', 'genre', 'title', 'track', 'year', 'length', 'filename'] AS known,
           CASE rule_kind
               WHEN 'range' THEN checked IN ('track', 'year', 'length')
               WHEN 'not_null' THEN list_has_all(known, [checked, coalesce(given, needed, checked)])
               ELSE false END AS usable
    FROM check_rules),
records AS (
    SELECT filename,
           MAP {'album': album, 'artist': artist, 'genre': genre, 'title': title,
                'track': track::VARCHAR, 'year': year::VARCHAR, 'length': length::VARCHAR,
                'filename': filename} AS cells
    FROM flat_tags),
broken AS (
    SELECT rule_id, filename
    FROM rules JOIN records ON usable AND CASE
        WHEN rule_kind = 'range' THEN try_cast(cells[checked] AS BIGINT) < min_value
                                   OR try_cast(cells[checked] AS BIGINT) > max_value
        WHEN given IS NOT NULL THEN cells[checked] IS NULL AND cells[given] IS NOT NULL
        WHEN needed IS NOT NULL THEN cells[checked] IS NOT NULL AND cells[needed] IS NULL
        ELSE cells[checked] IS NULL END)
SELECT rule_id, usable, CASE WHEN usable THEN count(filename) END AS violations,
       min(filename) AS first_filename
FROM rules LEFT JOIN broken USING (rule_id) GROUP BY rule_id, usable
