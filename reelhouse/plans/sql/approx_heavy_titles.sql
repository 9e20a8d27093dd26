SELECT title, count(*) / (SELECT count(title) FROM watch_log) AS est_share
FROM watch_log WHERE title IS NOT NULL GROUP BY title HAVING est_share >= 0.01
