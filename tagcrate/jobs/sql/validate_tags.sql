SELECT rule, filename,
       CASE WHEN rule IN ('track_range', 'track_without_album') THEN track
            WHEN rule = 'year_range' THEN year END AS value
FROM (SELECT *, unnest(${broken_rules}) AS rule FROM flat_tags)
