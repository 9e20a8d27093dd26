-- with: star_model
SELECT id_genre, name FROM dim_genre
