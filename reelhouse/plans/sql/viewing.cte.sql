-- Export rows the model loads (non-NULL title, not a limited series) with their day-first date read.
view_rows AS (
  SELECT title, insert_timestamp,
         CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS day
  FROM watch_log
  WHERE title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')
),
viewings AS (SELECT DISTINCT title, day FROM view_rows WHERE day IS NOT NULL)
