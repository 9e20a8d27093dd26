-- with: star_model
SELECT fct_streaming_id, title, streaming_date, id_movie FROM fact
