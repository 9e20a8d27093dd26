-- with: viewing
-- with: genres
SELECT CAST(date_trunc('week', v.day) AS DATE) AS week_start, tg.genre, count(*) AS n_views
FROM viewings v JOIN title_genres tg ON tg.title = v.title GROUP BY 1, 2
