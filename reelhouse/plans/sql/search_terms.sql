SELECT title, replace(title, ' ', '+') AS search_term FROM (SELECT DISTINCT title FROM watch_log WHERE title IS NOT NULL)
