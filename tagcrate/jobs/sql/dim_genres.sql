SELECT DISTINCT md5(genre) AS GENRE_ID, genre AS GENRE FROM flat_tags WHERE genre IS NOT NULL
