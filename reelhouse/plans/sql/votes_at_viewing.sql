-- with: viewing
-- with: rebuilt
-- with: movie_snapshots
SELECT r.title, streaming_date, r.id_movie, s.release_date, vote_average, vote_count, insert_timestamp AS snapshot_time
FROM (SELECT *, streaming_date + INTERVAL 1 DAY AS day_end FROM rebuilt) r LEFT JOIN snapshots s ON s.id_movie = r.id_movie
QUALIFY row_number() OVER (PARTITION BY r.title, streaming_date, r.id_movie ORDER BY
  coalesce(timezone('UTC', insert_timestamp) < day_end, false) DESC,
  CASE WHEN timezone('UTC', insert_timestamp) < day_end THEN insert_timestamp END DESC NULLS LAST, insert_timestamp NULLS LAST,
  vote_count DESC NULLS LAST, vote_average DESC NULLS LAST, s.title NULLS LAST, s.release_date DESC NULLS LAST) = 1
