-- Every stored snapshot of a movie: rows of the dimension and of the catalogue details.
snapshots AS (
  SELECT id_movie, title, release_date, vote_average, vote_count, insert_timestamp FROM known_movies WHERE id_movie IS NOT NULL
  UNION ALL
  SELECT id, title,
         CAST(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(release_date, '%Y-%m-%d') END AS TIMESTAMP),
         vote_average, vote_count, insert_timestamp
  FROM detail_rows WHERE id IS NOT NULL)
