WITH RECURSIVE names AS (
    SELECT lower(trim(artist, ' ')) AS name, count(*) AS row_count
    FROM flat_tags GROUP BY name HAVING length(name) >= 8),
cuts AS (
    SELECT name, substr(name, 1, place - 1) AS head, substr(name, place + 1) AS tail
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)),
edits AS (
    SELECT one.name AS a, other.name AS b FROM cuts one JOIN cuts other USING (head, tail)
    UNION
    SELECT cuts.name, names.name FROM cuts JOIN names ON names.name = head || tail),
links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
connected AS (
    SELECT name, name AS member FROM names
    UNION
    SELECT name, b FROM connected JOIN links ON a = member)
SELECT own.name AS artist_key,
       first(member ORDER BY other.row_count DESC, member) AS preferred,
       own.row_count, count(*) AS cluster_size
FROM connected JOIN names own USING (name) JOIN names other ON other.name = member
GROUP BY own.name, own.row_count HAVING count(*) > 1
