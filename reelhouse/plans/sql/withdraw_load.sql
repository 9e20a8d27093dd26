-- with: viewing
-- with: rebuilt
WITH result AS (
  SELECT * FROM rebuilt r
  WHERE EXISTS (SELECT 1 FROM view_rows v WHERE v.title = r.title AND v.day = r.streaming_date
                AND v.insert_timestamp <> TIMESTAMPTZ '2025-01-05 03:00:00+00'))
SELECT CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS fct_streaming_id,
       title, streaming_date, id_movie
FROM (SELECT *, ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT::HUGEINT AS u FROM result)
