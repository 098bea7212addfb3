WITH main AS (
    SELECT artist, genre AS main_genre FROM flat_tags WHERE genre IS NOT NULL GROUP BY artist, genre
    QUALIFY row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, genre) = 1)
SELECT artist, count(*) AS songs, count(DISTINCT album) AS albums,
       count(*) FILTER (album IS NULL) AS singles,
       min(year) FILTER (year BETWEEN 1920 AND 10000) AS first_year,
       max(year) FILTER (year BETWEEN 1920 AND 10000) AS last_year,
       sum(length)::BIGINT AS total_ms, main_genre
FROM flat_tags LEFT JOIN main USING (artist)
WHERE artist IS NOT NULL GROUP BY artist, main_genre
