-- The collection counts and violation counts of `records`.
SELECT measure, value
FROM (SELECT ${counts} FROM records)
UNPIVOT (value FOR measure IN (raw_records, artists, albums))
UNION ALL
SELECT rule, (SELECT count(*) FROM records WHERE list_contains(${broken_rules}, rule))
FROM (${rule_names})
