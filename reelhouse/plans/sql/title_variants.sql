SELECT norm_title, count(*) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT title, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS norm_title, count(*) AS n
      FROM watch_log WHERE title IS NOT NULL GROUP BY title)
GROUP BY norm_title HAVING count(*) >= 2
