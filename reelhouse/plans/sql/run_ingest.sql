-- with: pending
WITH last_call AS (SELECT body FROM genre_lists ORDER BY fetched_at DESC LIMIT 1)
SELECT 'raw_movie' AS table_name, count(*) AS n_rows FROM watch_log, imark WHERE insert_timestamp >= imark.m
UNION ALL SELECT 'raw_movie_details', count(*) FROM enriched
UNION ALL SELECT 'raw_genre_details',
       coalesce(sum(len(from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]'))), 0)
  FROM last_call WHERE json_valid(body) AND json_type(body, '$.genres') = 'ARRAY'
