-- with: star_model
SELECT title, streaming_date, id_movie FROM fact
