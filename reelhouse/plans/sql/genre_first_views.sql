-- with: viewing
-- with: genres
WITH weeks AS (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week_start FROM viewings),
views AS (SELECT CAST(date_trunc('week', v.day) AS DATE) AS week_start, tg.genre, count(*) AS n
          FROM viewings v JOIN title_genres tg ON tg.title = v.title GROUP BY 1, 2),
firsts AS (SELECT genre, min(week_start) AS first_week FROM views GROUP BY genre),
filled AS (SELECT f.genre, f.first_week, w.week_start, coalesce(v.n, 0) AS n_views
           FROM firsts f JOIN weeks w ON w.week_start >= f.first_week
           LEFT JOIN views v ON v.genre = f.genre AND v.week_start = w.week_start)
SELECT genre, first_week, week_start, n_views,
       n_views - lag(n_views) OVER (PARTITION BY genre ORDER BY week_start) AS growth
FROM filled
