-- with: daily_details
-- with: star_model
SELECT * FROM serving
