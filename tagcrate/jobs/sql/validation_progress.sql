WITH merged AS (${merged}),
had AS (SELECT DISTINCT filename, unnest(${broken_rules}) AS rule, true AS was FROM flat_tags),
has AS (SELECT DISTINCT filename, unnest(${broken_rules}) AS rule, true AS stays FROM merged),
fates AS (
    SELECT rule, CASE WHEN was AND stays THEN 'remaining'
                      WHEN stays THEN 'introduced'
                      WHEN filename IN (SELECT filename FROM merged) THEN 'repaired'
                      ELSE 'gone' END AS fate
    FROM had FULL JOIN has USING (filename, rule))
SELECT rule, count(*) FILTER (fate = 'remaining') AS remaining,
       count(*) FILTER (fate = 'repaired') AS repaired, count(*) FILTER (fate = 'gone') AS gone,
       count(*) FILTER (fate = 'introduced') AS introduced
FROM (${rule_names}) LEFT JOIN fates USING (rule) GROUP BY rule
