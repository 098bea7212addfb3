SELECT artist, CASE WHEN artist IS NOT NULL THEN album END AS album, year,
       list({'track': track, 'title': title, 'filename': filename, 'genre': genre, 'length': length}
            ORDER BY track NULLS FIRST, title NULLS FIRST, filename, genre NULLS FIRST,
                     length NULLS FIRST) AS songs
FROM flat_tags GROUP BY 1, 2, 3
