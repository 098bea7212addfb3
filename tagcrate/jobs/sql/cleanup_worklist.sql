WITH files AS (
    SELECT filename, len(list_distinct(flatten(list(broken)))) AS faults
    FROM (SELECT filename, ${broken_rules} AS broken FROM flat_tags) GROUP BY filename)
SELECT regexp_extract(filename, '(?s)^(.*)/', 1) AS folder, count(*) AS files,
       count(*) FILTER (faults > 0) AS failing_files, sum(faults)::BIGINT AS violations,
       row_number() OVER (ORDER BY sum(faults) DESC, folder) AS priority
FROM files GROUP BY folder HAVING sum(faults) > 0
