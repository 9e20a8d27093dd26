WITH stuck AS (SELECT title FROM known_movies WHERE title IS NOT NULL GROUP BY title HAVING count(id_movie) = 0),
calls AS (
  SELECT l.*, row_number() OVER (PARTITION BY query_title ORDER BY fetched_at DESC, lookup_id DESC) AS rn,
         count(*) OVER (PARTITION BY query_title) AS n_calls
  FROM title_lookups l WHERE query_title IN (SELECT title FROM stuck))
SELECT query_title AS title, status_code, fetched_at AS failed_at, n_calls,
       fetched_at + INTERVAL 24 HOUR AS retry_after
FROM calls WHERE rn = 1 AND (status_code IS NULL OR status_code IN (429, 500, 502, 503, 504))
