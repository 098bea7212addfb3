SELECT *, raw_records / sum(raw_records) OVER (PARTITION BY genre) AS genre_share
FROM (SELECT genre, CASE WHEN year BETWEEN 1920 AND 10000 THEN year // 10 * 10 END AS decade,
             ${counts}, avg(length) AS mean_length
      FROM flat_tags GROUP BY genre, decade)
