-- with: star_model
SELECT 'dim_movie' AS table_name, 'id_movie' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE id_movie IS NULL) AS n_null,
       count(*) FILTER (WHERE id_movie IN (SELECT id_movie FROM dim_movie GROUP BY id_movie HAVING count(*) > 1)) AS n_broken
FROM dim_movie
UNION ALL
SELECT 'dim_genre', 'id_genre', count(*), count(*) FILTER (WHERE id_genre IS NULL),
       count(*) FILTER (WHERE id_genre IN (SELECT id_genre FROM dim_genre GROUP BY id_genre HAVING count(*) > 1))
FROM dim_genre
UNION ALL
SELECT 'fct_streaming', 'fct_streaming_id', count(*), count(*) FILTER (WHERE fct_streaming_id IS NULL),
       count(*) FILTER (WHERE fct_streaming_id IN (SELECT fct_streaming_id FROM fact GROUP BY 1 HAVING count(*) > 1))
FROM fact
UNION ALL
SELECT 'bridge_movie_genre', 'id_movie', count(*), count(*) FILTER (WHERE id_movie IS NULL),
       count(*) FILTER (WHERE id_movie IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_movie m WHERE m.id_movie = b.id_movie))
FROM bridge b
UNION ALL
SELECT 'bridge_movie_genre', 'id_genre', count(*), count(*) FILTER (WHERE id_genre IS NULL),
       count(*) FILTER (WHERE id_genre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_genre g WHERE g.id_genre = b.id_genre))
FROM bridge b
