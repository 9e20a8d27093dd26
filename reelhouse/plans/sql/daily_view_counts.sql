-- with: viewing
SELECT day, count(DISTINCT title) AS n_views, count(*) AS n_rows FROM view_rows WHERE day IS NOT NULL GROUP BY day
