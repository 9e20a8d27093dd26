-- with: viewing
-- with: rebuilt
WITH forms AS (SELECT DISTINCT title, lower(regexp_replace(title, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS form FROM rebuilt),
spellings AS (
  SELECT f.form, r.title, count(DISTINCT r.streaming_date) AS n FROM rebuilt r JOIN forms f ON f.title = r.title GROUP BY 1, 2),
common AS (
  SELECT form, title AS common, count(*) OVER (PARTITION BY form) AS n_spellings FROM spellings
  QUALIFY row_number() OVER (PARTITION BY form ORDER BY n DESC, title) = 1),
named AS (
  SELECT c.common AS title, c.n_spellings, r.streaming_date, r.id_movie
  FROM rebuilt r JOIN forms f ON f.title = r.title JOIN common c ON c.form = f.form),
result AS (
  SELECT title, streaming_date, id_movie FROM named WHERE n_spellings = 1
  UNION ALL
  SELECT d.title, d.streaming_date, i.id_movie
  FROM (SELECT DISTINCT title, streaming_date FROM named WHERE n_spellings > 1) d
  LEFT JOIN (SELECT DISTINCT title, id_movie FROM named WHERE id_movie IS NOT NULL) i ON i.title = d.title)
SELECT CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS fct_streaming_id,
       title, streaming_date, id_movie
FROM (SELECT *, ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT::HUGEINT AS u FROM result)
