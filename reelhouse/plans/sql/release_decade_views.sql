-- with: viewing
WITH decades AS (
  SELECT DISTINCT title, CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade
  FROM known_movies WHERE id_movie IS NOT NULL AND release_date IS NOT NULL AND title IS NOT NULL)
SELECT decade, count(*) AS n_views, count(DISTINCT v.title) AS n_titles
FROM viewings v JOIN decades d ON d.title = v.title GROUP BY decade
