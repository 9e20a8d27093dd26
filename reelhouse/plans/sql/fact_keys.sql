WITH pairs AS (
  SELECT DISTINCT title, CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                   THEN try_strptime(date, '%d/%m/%Y') END AS TIMESTAMP) AS streaming_date
  FROM watch_log WHERE title IS NOT NULL),
keyed AS (
  SELECT title, streaming_date,
         ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT AS u
  FROM pairs WHERE streaming_date IS NOT NULL)
SELECT title, streaming_date,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u::HUGEINT - 18446744073709551616 ELSE u::HUGEINT END AS BIGINT) AS fct_streaming_id
FROM keyed
