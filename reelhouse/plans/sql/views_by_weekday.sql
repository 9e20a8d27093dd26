-- with: viewing
SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS n_views, count(DISTINCT day) AS n_days,
       count(*) / count(DISTINCT day) AS avg_views_per_day
FROM viewings GROUP BY 1
