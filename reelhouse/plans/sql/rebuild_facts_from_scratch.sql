WITH rows AS (
  SELECT DISTINCT title, CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                   THEN try_strptime(date, '%d/%m/%Y') END AS TIMESTAMP) AS streaming_date
  FROM watch_log WHERE title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')),
keyed AS (
  SELECT title, streaming_date,
         ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT AS u
  FROM rows WHERE streaming_date IS NOT NULL),
ids AS (SELECT DISTINCT title, id FROM detail_rows WHERE title IS NOT NULL)
SELECT CAST(CASE WHEN u >= 9223372036854775808 THEN u::HUGEINT - 18446744073709551616 ELSE u::HUGEINT END AS BIGINT) AS fct_streaming_id,
       k.title, k.streaming_date, i.id AS id_movie
FROM keyed k LEFT JOIN ids i ON i.title = k.title
