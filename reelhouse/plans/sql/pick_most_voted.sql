-- with: lookups
SELECT u.lookup_id, u.query_title, CAST(len(u.results) AS INTEGER) AS n_candidates, m.most_voted_id AS picked_id
FROM usable u LEFT JOIN most_pick m ON m.lookup_id = u.lookup_id
