SELECT title, date, count(*) AS n_rows, count(DISTINCT insert_timestamp) AS n_batches,
       min(insert_timestamp) AS first_loaded, max(insert_timestamp) AS last_loaded
FROM watch_log GROUP BY title, date HAVING count(*) > 1
