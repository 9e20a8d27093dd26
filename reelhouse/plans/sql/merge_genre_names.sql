WITH events AS (
  SELECT fetch_id, fetched_at, g.id AS id_genre, g.name AS name, pos
  FROM (SELECT fetch_id, fetched_at,
               unnest(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS g,
               generate_subscripts(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]'), 1) AS pos
        FROM genre_lists WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.genres') = 'ARRAY')
  WHERE g.id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_genre ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY id_genre) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id_genre) AS last_seen
  FROM events)
SELECT id_genre, name, first_seen, last_seen FROM ranked WHERE rn = 1
