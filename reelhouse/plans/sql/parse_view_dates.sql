SELECT date, CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN try_strptime(date, '%d/%m/%Y') END AS TIMESTAMP) AS streaming_date
FROM (SELECT DISTINCT date FROM watch_log)
