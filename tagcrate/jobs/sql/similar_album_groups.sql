WITH RECURSIVE pairs AS (
    SELECT [artist_a, album_a] AS a, [artist_b, album_b] AS b FROM (${similar_albums})),
links AS (FROM pairs UNION ALL SELECT b, a FROM pairs),
reach AS (
    SELECT a AS name, a AS other FROM links
    UNION
    SELECT name, b FROM reach JOIN links ON other = a),
members AS (
    SELECT DISTINCT artist, album, head, lower(trim(title, ' ')) AS title_key
    FROM flat_tags JOIN (SELECT name, min(other) AS head FROM reach GROUP BY name)
      ON artist = name[1] AND album = name[2]
    WHERE title_key <> ''),
sizes AS (
    SELECT head, count(DISTINCT (artist, album)) AS group_size,
           count(DISTINCT title_key) AS group_titles
    FROM members GROUP BY head)
SELECT artist, album, count(*) AS titles, head[1] AS first_artist, head[2] AS first_album,
       group_size, group_titles
FROM members JOIN sizes USING (head) GROUP BY ALL
