WITH rows AS (
  SELECT *, title IS NOT NULL AND contains(upper(title), 'LIMITED SERIE') AS limited,
         CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS day
  FROM watch_log),
judged AS (SELECT *, NOT limited AND title IS NOT NULL AND day IS NOT NULL AS usable FROM rows),
firsts AS (SELECT title, day, min(insert_timestamp) AS insert_timestamp FROM judged WHERE usable GROUP BY title, day),
news AS (SELECT insert_timestamp, count(*) AS n FROM firsts GROUP BY 1)
SELECT j.insert_timestamp, count(*) AS n_rows, count(*) FILTER (WHERE limited) AS n_limited,
       count(*) FILTER (WHERE NOT limited AND NOT usable) AS n_rejected, coalesce(any_value(n.n), 0) AS n_new,
       count(*) FILTER (WHERE usable) - coalesce(any_value(n.n), 0) AS n_repeated
FROM judged j LEFT JOIN news n ON n.insert_timestamp = j.insert_timestamp GROUP BY 1
