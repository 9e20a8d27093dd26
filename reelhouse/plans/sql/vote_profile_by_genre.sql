-- with: genres
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_movie ORDER BY insert_timestamp DESC NULLS LAST,
                        vote_count DESC NULLS LAST, vote_average DESC NULLS LAST, title NULLS LAST,
                               release_date DESC NULLS LAST) AS rn
                 FROM known_movies WHERE id_movie IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT DISTINCT l.id_movie, n.genre FROM known_links l JOIN latest_names n ON n.id_genre = l.id_genre)
SELECT genre, count(*) AS n_movies, avg(vote_average) AS avg_vote, CAST(sum(vote_count) AS BIGINT) AS total_votes
FROM pairs JOIN latest USING (id_movie) GROUP BY genre
