-- with: star_model
SELECT id_movie, id_genre FROM new_links
