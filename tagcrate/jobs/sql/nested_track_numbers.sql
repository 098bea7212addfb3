WITH entries AS (
    SELECT artist, entry.album, entry.year,
           list_transform(entry.songs, lambda song: song.track) AS track_numbers,
           list_sum(list_transform(entry.songs, lambda song: song.length))::BIGINT AS total_ms
    FROM (SELECT artist, unnest(albums) AS entry FROM artist_docs) WHERE len(entry.songs) > 0)
SELECT artist, album, year, track_numbers, known = list_sort(known) AS in_order, total_ms
FROM (SELECT *, list_filter(track_numbers, lambda track: track IS NOT NULL) AS known FROM entries)
