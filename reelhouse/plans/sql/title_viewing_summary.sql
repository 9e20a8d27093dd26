-- with: viewing
SELECT title, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS n_days, count(*) AS n_rows
FROM view_rows WHERE day IS NOT NULL GROUP BY title
