-- with: lookups
-- with: viewing
-- with: genres
WITH listed AS (SELECT unnest(results) AS c, generate_subscripts(results, 1) AS pos, fetched_at, lookup_id FROM usable),
movies AS (
  SELECT c.id AS id_movie, c.title AS title, c.vote_average AS vote_average, c.vote_count AS vote_count, c.genre_ids AS genre_ids
  FROM listed WHERE c.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC NULLS LAST, lookup_id DESC NULLS LAST, pos DESC) = 1),
watched AS (SELECT DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title FROM watch_log WHERE title IS NOT NULL),
unwatched AS (
  SELECT * FROM movies m
  WHERE NOT EXISTS (SELECT 1 FROM known_movies k WHERE k.id_movie = m.id_movie)
    AND NOT EXISTS (SELECT 1 FROM last_pick p WHERE p.pick.id = m.id_movie)
    AND NOT EXISTS (SELECT 1 FROM watched w WHERE w.title = lower(regexp_replace(m.title, '^\s+|\s+$', '', 'g')))),
views AS (SELECT genre, count(*) AS n_views FROM viewings JOIN title_genres USING (title) GROUP BY genre),
movie_genres AS (
  SELECT DISTINCT id_movie, genre FROM (SELECT id_movie, unnest(genre_ids) AS id_genre FROM unwatched) JOIN latest_names USING (id_genre))
SELECT id_movie, any_value(title) AS title, any_value(vote_average) AS vote_average, any_value(vote_count) AS vote_count,
       CAST(sum(coalesce(n_views, 0)) AS DOUBLE) / count(*) AS score
FROM unwatched JOIN movie_genres USING (id_movie) LEFT JOIN views USING (genre)
GROUP BY id_movie ORDER BY score DESC, vote_count DESC NULLS LAST, id_movie
