SELECT CAST(fetched_at AS DATE) AS day, status_code, count(*) AS n_calls, count(DISTINCT query_title) AS n_titles,
       count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) AS n_unparsed
FROM title_lookups GROUP BY 1, 2
