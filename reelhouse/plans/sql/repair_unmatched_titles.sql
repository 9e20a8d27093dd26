-- with: corrections
WITH stuck AS (SELECT title FROM known_movies WHERE title IS NOT NULL GROUP BY title HAVING count(id_movie) = 0)
SELECT s.title, p.id AS id_movie,
       CAST(CASE WHEN regexp_full_match(p.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.release_date, '%Y-%m-%d') END AS TIMESTAMP) AS release_date,
       p.vote_average, p.vote_count,
       CASE WHEN EXISTS (SELECT 1 FROM known_links k WHERE k.id_movie = p.id) THEN 0
            ELSE coalesce(len(list_distinct(p.genre_ids)), 0) END AS n_links,
       coalesce(v.n, 0) AS n_facts
FROM stuck s JOIN (SELECT title, unnest([last_voted]) AS p FROM latest) l ON l.title = s.title LEFT JOIN n_viewings v ON v.title = s.title
WHERE p.id IS NOT NULL
