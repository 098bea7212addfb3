SELECT to_timestamp(floor(epoch(read_at) / 3600) * 3600) AS hour_start, count(*) AS reads,
       count(*) FILTER (kind = 1) AS no_tags, count(*) FILTER (kind = 2) AS tagged_length,
       count(*) FILTER (kind = 3) AS measured_length, count(*) FILTER (kind = 4) AS no_length
FROM (SELECT read_at, CASE WHEN frames IS NULL THEN 1 WHEN tlen IS NOT NULL THEN 2
                           WHEN isfinite(audio_seconds) THEN 3 ELSE 4 END AS kind
      FROM (${read_texts}))
GROUP BY hour_start
