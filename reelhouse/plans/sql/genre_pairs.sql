-- with: viewing
-- with: genres
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_views
FROM viewings v JOIN title_genres a ON a.title = v.title JOIN title_genres b ON b.title = v.title AND a.genre < b.genre
GROUP BY 1, 2
