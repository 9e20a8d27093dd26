SELECT title, date FROM watch_log WHERE contains(title, 'Limited Series')
