SELECT row_number() OVER (
           ORDER BY artist NULLS FIRST, album NULLS FIRST, year NULLS FIRST, track NULLS FIRST,
                    title NULLS FIRST, filename, genre NULLS FIRST, length NULLS FIRST) AS position,
       *
FROM flat_tags
