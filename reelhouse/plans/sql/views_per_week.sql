-- with: star_model
SELECT CAST(date_trunc('week', streaming_date) AS DATE) AS week_start,
       count(DISTINCT (title, streaming_date)) AS n_views,
       count(DISTINCT CASE WHEN NOT flag_movie_detail THEN (title, streaming_date) END) AS n_movie_views,
       count(DISTINCT streaming_date) AS n_days
FROM serving GROUP BY 1
