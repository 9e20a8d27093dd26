-- with: lookups
WITH stuck AS (SELECT title FROM known_movies WHERE title IS NOT NULL GROUP BY title HAVING count(id_movie) = 0),
latest AS (
  SELECT * FROM (
    SELECT s.title, l.lookup_id, l.pick,
           row_number() OVER (PARTITION BY s.title ORDER BY l.fetched_at DESC, l.lookup_id DESC) AS rn
    FROM stuck s JOIN last_pick l ON l.query_title = s.title)
  WHERE rn = 1)
SELECT title, lookup_id, pick.id AS picked_id, CAST(len(pick.genre_ids) AS INTEGER) AS n_genres
FROM latest WHERE pick IS NOT NULL
