-- The names of the built-in rules that the row breaks, in alphabetical order.
list_filter([
    CASE WHEN artist IS NULL THEN 'artist_missing' END,
    CASE WHEN genre IS NULL THEN 'genre_missing' END,
    CASE WHEN title IS NULL THEN 'title_missing' END,
    CASE WHEN track IS NULL AND artist IS NOT NULL AND album IS NOT NULL THEN 'track_missing' END,
    CASE WHEN track NOT BETWEEN 1 AND 1000 THEN 'track_range' END,
    CASE WHEN track IS NOT NULL AND (artist IS NULL OR album IS NULL)
         THEN 'track_without_album' END,
    CASE WHEN year IS NULL AND artist IS NOT NULL AND album IS NOT NULL THEN 'year_missing' END,
    CASE WHEN year NOT BETWEEN 1920 AND 10000 THEN 'year_range' END
], lambda name: name IS NOT NULL)
