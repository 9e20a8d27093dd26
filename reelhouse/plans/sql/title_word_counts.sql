SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(title, ' ')) AS word FROM watch_log WHERE title IS NOT NULL) GROUP BY word
