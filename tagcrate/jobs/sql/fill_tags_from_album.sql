WITH genres AS (
    SELECT artist, album, genre AS usual_genre FROM flat_tags WHERE genre IS NOT NULL
    GROUP BY artist, album, genre
    QUALIFY row_number() OVER (PARTITION BY artist, album ORDER BY count(*) DESC, genre) = 1),
years AS (
    SELECT artist, album, year AS usual_year FROM flat_tags WHERE year BETWEEN 1920 AND 10000
    GROUP BY artist, album, year
    QUALIFY row_number() OVER (PARTITION BY artist, album ORDER BY count(*) DESC, year) = 1),
filled AS (
    SELECT filename, genre AS old_genre, year AS old_year,
           coalesce(genre, usual_genre) AS new_genre,
           CASE WHEN year BETWEEN 1920 AND 10000 THEN year ELSE coalesce(usual_year, year) END
               AS new_year
    FROM flat_tags LEFT JOIN genres USING (artist, album) LEFT JOIN years USING (artist, album))
SELECT filename, new_genre AS genre, new_year AS year,
       new_genre IS DISTINCT FROM old_genre AS genre_changed,
       new_year IS DISTINCT FROM old_year AS year_changed
FROM filled
