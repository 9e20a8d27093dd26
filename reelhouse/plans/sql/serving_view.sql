-- with: star_model
SELECT * FROM serving
