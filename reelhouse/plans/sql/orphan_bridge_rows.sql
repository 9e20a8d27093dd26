WITH named AS (
  SELECT DISTINCT g.id FROM (
    SELECT unnest(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS g
    FROM genre_lists WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.genres') = 'ARRAY')
  WHERE g.id IS NOT NULL),
movies AS (SELECT DISTINCT id_movie FROM known_movies WHERE id_movie IS NOT NULL)
SELECT id_movie, id_genre,
       CASE WHEN id_movie IS NULL OR id_movie NOT IN (SELECT id_movie FROM movies) THEN 'no_movie' ELSE 'no_genre' END AS reason
FROM known_links
WHERE id_movie IS NULL OR id_movie NOT IN (SELECT id_movie FROM movies)
   OR id_genre IS NULL OR id_genre NOT IN (SELECT id FROM named)
