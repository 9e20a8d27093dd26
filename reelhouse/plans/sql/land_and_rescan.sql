SELECT title, date FROM watch_log
