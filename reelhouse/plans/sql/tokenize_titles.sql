SELECT title, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
FROM (SELECT title, string_split(title, ' ') AS parts FROM watch_log WHERE title IS NOT NULL)
