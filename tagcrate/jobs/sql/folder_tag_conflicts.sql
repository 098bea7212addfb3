WITH counted AS (
    SELECT folder, tag, value, count(*) AS n
    FROM (SELECT regexp_extract(filename, '(?s)^(.*)/', 1) AS folder, artist, album, genre,
                 year::VARCHAR AS year
          FROM (SELECT DISTINCT * FROM flat_tags))
    UNPIVOT (value FOR tag IN (artist, album, genre, year))
    GROUP BY folder, tag, value)
SELECT folder, tag, count(*) AS variants, first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM counted GROUP BY folder, tag HAVING count(*) > 1
