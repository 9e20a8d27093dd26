SELECT id, count(DISTINCT (vote_count, vote_average)) AS n_snapshots, min(vote_count) AS min_votes,
       max(vote_count) AS max_votes, min(insert_timestamp) AS first_loaded, max(insert_timestamp) AS last_loaded
FROM detail_rows WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT (vote_count, vote_average)) >= 2
