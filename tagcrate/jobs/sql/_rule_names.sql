-- The built-in rules.
SELECT unnest(['artist_missing', 'genre_missing', 'title_missing', 'track_missing', 'track_range',
               'track_without_album', 'year_missing', 'year_range']) AS rule
