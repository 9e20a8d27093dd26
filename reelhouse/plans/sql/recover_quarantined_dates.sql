-- with: viewing
-- with: rebuilt
WITH texts AS (SELECT DISTINCT title, trim(date, ' ') AS date FROM watch_log
               WHERE title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')),
recovered AS (
  SELECT DISTINCT title, CAST(CASE
      WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')
      WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(date, '%d-%m-%Y')
      WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS TIMESTAMP) AS streaming_date
  FROM texts),
result AS (
  SELECT r.title, r.streaming_date, i.id AS id_movie FROM recovered r LEFT JOIN detail_ids i ON i.title = r.title
  WHERE r.streaming_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM viewings v WHERE v.title = r.title AND v.day = r.streaming_date))
SELECT CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS fct_streaming_id,
       title, streaming_date, id_movie
FROM (SELECT *, ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT::HUGEINT AS u FROM result)
