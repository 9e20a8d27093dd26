SELECT g.id AS id, g.name AS name, fetched_at AS insert_timestamp
FROM (SELECT fetched_at, unnest(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]')) AS g
      FROM genre_lists WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.genres') = 'ARRAY')
