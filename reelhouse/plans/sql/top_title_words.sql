SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(string_split(title, ' ')) AS word FROM watch_log WHERE title IS NOT NULL) GROUP BY word)
ORDER BY rank LIMIT 20
