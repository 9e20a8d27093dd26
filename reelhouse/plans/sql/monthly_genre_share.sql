-- with: viewing
-- with: genres
WITH monthly AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, title FROM viewings),
per_genre AS (SELECT month, genre, count(*) AS n_views FROM monthly m JOIN title_genres tg ON tg.title = m.title GROUP BY 1, 2),
per_month AS (SELECT month, count(*) AS n_month FROM monthly WHERE title IN (SELECT title FROM title_genres) GROUP BY 1)
SELECT month, genre, n_views, n_views / n_month AS share FROM per_genre JOIN per_month USING (month)
