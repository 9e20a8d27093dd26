-- with: lookups
SELECT lookup_id, query_title, CAST(len(results) AS INTEGER) AS n_candidates, pick.id AS picked_id FROM last_pick
