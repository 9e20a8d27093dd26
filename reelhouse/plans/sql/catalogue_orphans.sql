SELECT id, title, count(*) AS n_rows, count(DISTINCT genre_ids) AS n_genres
FROM detail_rows d
WHERE title IS NULL OR NOT EXISTS (SELECT 1 FROM watch_log w WHERE w.title = d.title)
GROUP BY id, title
