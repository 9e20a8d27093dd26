-- with: star_model
SELECT *, CAST(date_trunc('week', streaming_date) AS DATE) AS week_start FROM serving
