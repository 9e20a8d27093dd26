-- with: star_model
SELECT 'dim_movie' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT * FROM new_movies)
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'bridge_movie_genre', count(*) FROM new_links
UNION ALL SELECT 'fct_streaming', count(*) FROM fact
