-- with: lookups
imark AS (SELECT max(last_value) AS m FROM flow_marks WHERE flow_name = 'ingest'),
pending AS (
  SELECT title, date FROM watch_log, imark
  WHERE insert_timestamp >= imark.m AND title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')
    AND title NOT IN (SELECT title FROM known_movies WHERE title IS NOT NULL)
),
pending_distinct AS (SELECT DISTINCT title FROM pending),
latest_response AS (
  SELECT * FROM (
    SELECT p.title, l.lookup_id, l.pick,
           row_number() OVER (PARTITION BY p.title ORDER BY l.fetched_at DESC, l.lookup_id DESC) AS rn
    FROM pending_distinct p JOIN last_pick l ON l.query_title = p.title)
  WHERE rn = 1
),
enriched AS (
  SELECT pick.adult AS adult, pick.backdrop_path AS backdrop_path, CAST(g AS VARCHAR) AS genre_ids,
         pick.id AS id, pick.original_language AS original_language, pick.original_title AS original_title,
         pick.overview AS overview, pick.popularity AS popularity, pick.poster_path AS poster_path,
         pick.release_date AS release_date, pick.title AS title, pick.video AS video,
         pick.vote_average AS vote_average, pick.vote_count AS vote_count,
         TIMESTAMPTZ '2025-01-10 00:00:00+00' AS insert_timestamp
  FROM (SELECT pick, unnest(pick.genre_ids) AS g FROM latest_response WHERE pick IS NOT NULL)
)
