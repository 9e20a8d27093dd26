-- with: star_model
SELECT DISTINCT id_movie, title, release_date, vote_average, vote_count FROM new_movies
