SELECT insert_timestamp, count(day) AS n_rows, count(*) FILTER (WHERE load_day - day > 7) AS n_late,
       count(*) FILTER (WHERE day > load_day) AS n_future, CAST(max(load_day - day) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE day IS NULL) AS n_unreadable
FROM (SELECT insert_timestamp, CAST(insert_timestamp AS DATE) AS load_day,
             CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS day
      FROM watch_log)
GROUP BY insert_timestamp
