SELECT violations, CASE violations WHEN '' THEN 'clean' ELSE 'quarantine' END AS destination,
       count(*) AS row_count
FROM (SELECT coalesce(array_to_string(${broken_rules}, ','), '') AS violations FROM flat_tags)
GROUP BY violations
