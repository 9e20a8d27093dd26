-- with: pending
WITH calls AS (SELECT query_title AS title, count(*) AS n FROM title_lookups GROUP BY 1)
SELECT p.title,
       CASE WHEN c.n IS NULL THEN 'not_searched' WHEN r.title IS NULL THEN 'error'
            WHEN r.pick IS NULL THEN 'no_match' ELSE 'no_genres' END AS reason,
       coalesce(c.n, 0) AS n_calls
FROM pending_distinct p LEFT JOIN calls c ON c.title = p.title LEFT JOIN latest_response r ON r.title = p.title
WHERE c.n IS NULL OR r.title IS NULL OR r.pick IS NULL OR coalesce(len(r.pick.genre_ids), 0) = 0
