-- Genre names of the latest status-200 genre-list call, and the genres of each watched title.
latest_genre_call AS (
  SELECT body FROM genre_lists WHERE status_code = 200 ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
),
latest_names AS (
  SELECT DISTINCT g.id AS id_genre, g.name AS genre
  FROM (SELECT unnest(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS g
        FROM latest_genre_call WHERE json_valid(body) AND json_type(body, '$.genres') = 'ARRAY')
  WHERE g.id IS NOT NULL AND g.name IS NOT NULL
),
title_genres AS (
  SELECT DISTINCT m.title, n.genre
  FROM known_movies m JOIN known_links l ON l.id_movie = m.id_movie JOIN latest_names n ON n.id_genre = l.id_genre
  WHERE m.id_movie IS NOT NULL AND m.title IS NOT NULL
)
