-- with: viewing
SELECT week_start, n_views, n_matched, n_matched / n_views AS match_rate FROM (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS n_views,
         count(*) FILTER (WHERE title IN (SELECT title FROM known_movies WHERE id_movie IS NOT NULL AND title IS NOT NULL)) AS n_matched
  FROM viewings GROUP BY 1)
