-- with: star_model
SELECT genre, count(DISTINCT (title, streaming_date)) AS n_views
FROM serving WHERE genre IS NOT NULL
GROUP BY genre ORDER BY n_views DESC, genre
