WITH details AS (
  SELECT id AS id_movie, TRY_CAST(trunc(TRY_CAST(genre_ids AS DECIMAL(38, 10))) AS BIGINT) AS id_genre, insert_timestamp
  FROM detail_rows WHERE id IS NOT NULL AND title IS NOT NULL AND NOT contains(upper(title), 'LIMITED SERIE')),
readable AS (SELECT * FROM details WHERE id_genre IS NOT NULL),
latest AS (SELECT id_movie, max(insert_timestamp) AS loaded FROM readable GROUP BY id_movie)
SELECT DISTINCT r.id_movie, r.id_genre FROM readable r JOIN latest l ON l.id_movie = r.id_movie AND l.loaded = r.insert_timestamp
UNION ALL
SELECT DISTINCT id_movie, id_genre FROM known_links k WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id_movie = k.id_movie)
