SELECT title, date, insert_timestamp,
       CASE WHEN title IS NULL THEN 'null_title' WHEN date IS NULL THEN 'null_date' ELSE 'bad_date' END AS reason
FROM watch_log
WHERE (title IS NULL OR NOT contains(upper(title), 'LIMITED SERIE'))
  AND (title IS NULL OR date IS NULL OR NOT regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(date, '%d/%m/%Y') IS NULL)
