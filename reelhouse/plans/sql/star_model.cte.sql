-- The star model after one transform run over the input tables (run time 2025-01-10).
tmark AS (SELECT max(last_value) AS m FROM flow_marks WHERE flow_name = 'transform'),
new_titles AS (
  SELECT DISTINCT title FROM watch_log, tmark
  WHERE insert_timestamp >= tmark.m AND title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')
),
detail_movies AS (
  SELECT DISTINCT id AS id_movie, title,
         CAST(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(release_date, '%Y-%m-%d') END AS TIMESTAMP) AS release_date,
         vote_average, vote_count
  FROM detail_rows
),
new_movies AS (
  SELECT d.id_movie, t.title, d.release_date, d.vote_average, d.vote_count
  FROM new_titles t LEFT JOIN detail_movies d ON d.title = t.title
  WHERE NOT EXISTS (SELECT 1 FROM known_movies k WHERE k.id_movie = d.id_movie)
    AND NOT EXISTS (SELECT 1 FROM known_movies k
                    WHERE k.title IS NOT DISTINCT FROM t.title AND k.id_movie IS NOT DISTINCT FROM d.id_movie)
),
dim_movie AS (
  SELECT id_movie, title, release_date, vote_average, vote_count FROM known_movies
  UNION ALL SELECT * FROM new_movies
),
genre_calls AS (
  SELECT fetch_id, fetched_at, status_code,
         CASE WHEN json_valid(body) AND json_type(body, '$.genres') = 'ARRAY'
              THEN from_json(json_extract(body, '$.genres'), '[{"id":"BIGINT","name":"VARCHAR"}]') END AS genres
  FROM genre_lists
),
genre_rows AS (
  SELECT g.id AS id, g.name AS name, fetched_at AS insert_timestamp
  FROM (SELECT fetched_at, unnest(genres) AS g FROM genre_calls WHERE status_code = 200 AND genres IS NOT NULL)
),
dim_genre AS (
  SELECT DISTINCT id AS id_genre, name FROM genre_rows, tmark WHERE insert_timestamp >= tmark.m
),
new_links AS (
  SELECT DISTINCT id AS id_movie,
         TRY_CAST(trunc(TRY_CAST(genre_ids AS DECIMAL(38, 10))) AS BIGINT) AS id_genre
  FROM detail_rows d, tmark
  WHERE d.insert_timestamp >= tmark.m AND d.title IS NOT NULL AND NOT contains(upper(d.title), 'LIMITED SERIE')
    AND NOT EXISTS (SELECT 1 FROM known_links k WHERE k.id_movie = d.id)
),
bridge AS (SELECT id_movie, id_genre FROM known_links UNION ALL SELECT * FROM new_links),
fact_rows AS (
  SELECT title, date, insert_timestamp,
         CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(date, '%d/%m/%Y') END AS TIMESTAMP) AS streaming_date
  FROM watch_log, tmark
  WHERE insert_timestamp >= tmark.m AND title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')
),
fact_keys AS (
  SELECT title, streaming_date,
         ('0x' || substr(md5(title || strftime(streaming_date, '%Y-%m-%d %H:%M:%S')), 1, 16))::UBIGINT AS u
  FROM (SELECT DISTINCT title, streaming_date FROM fact_rows WHERE streaming_date IS NOT NULL)
),
fact AS (
  SELECT CAST(CASE WHEN k.u >= 9223372036854775808 THEN k.u::HUGEINT - 18446744073709551616
                   ELSE k.u::HUGEINT END AS BIGINT) AS fct_streaming_id,
         k.title, k.streaming_date, i.id_movie
  FROM fact_keys k LEFT JOIN (SELECT DISTINCT title, id_movie FROM dim_movie) i ON i.title = k.title
),
serving AS (
  SELECT f.fct_streaming_id, f.streaming_date, f.title, dm.release_date, dm.vote_average, dm.vote_count,
         dg.name AS genre, f.id_movie IS NULL AS flag_movie_detail
  FROM fact f
  LEFT JOIN dim_movie dm ON f.id_movie = dm.id_movie
  LEFT JOIN bridge b ON f.id_movie = b.id_movie
  LEFT JOIN dim_genre dg ON b.id_genre = dg.id_genre
)
