-- with: corrections
WITH tied AS (SELECT title, list(DISTINCT id_movie) AS ids FROM known_movies WHERE title IS NOT NULL AND id_movie IS NOT NULL GROUP BY title),
most AS (
  SELECT lookup_id, c FROM candidates
  WHERE coalesce(c.vote_count > 0 OR (c.vote_count = 0 AND c.vote_average > 0), false)
  QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY c.vote_count DESC, c.vote_average DESC NULLS LAST, pos) = 1)
SELECT t.title, c.id AS id_movie, len(list_filter(t.ids, lambda i: i <> c.id)) AS n_replaced,
       CAST(CASE WHEN regexp_full_match(c.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.release_date, '%Y-%m-%d') END AS TIMESTAMP) AS release_date,
       c.vote_average, c.vote_count,
       CASE WHEN EXISTS (SELECT 1 FROM known_links k WHERE k.id_movie = c.id) THEN 0
            ELSE coalesce(len(list_distinct(c.genre_ids)), 0) END AS n_links,
       coalesce(v.n, 0) AS n_facts
FROM tied t JOIN latest l ON l.title = t.title JOIN most m ON m.lookup_id = l.lookup_id LEFT JOIN n_viewings v ON v.title = t.title
WHERE c.id IS NOT NULL AND len(list_filter(t.ids, lambda i: i <> c.id)) > 0
