-- with: movie_snapshots
SELECT id_movie, title, release_date, vote_average, vote_count FROM (
  SELECT *, row_number() OVER (PARTITION BY id_movie ORDER BY insert_timestamp DESC NULLS LAST,
                               vote_count DESC NULLS LAST, vote_average DESC NULLS LAST, title NULLS LAST,
                               release_date DESC NULLS LAST) AS rn
  FROM snapshots)
WHERE rn = 1
