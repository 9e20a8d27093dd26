-- with: lookups
SELECT l.lookup_id, l.query_title, l.pick.id AS last_voted_id, m.most_voted_id
FROM last_pick l LEFT JOIN most_pick m ON m.lookup_id = l.lookup_id
WHERE l.pick.id IS DISTINCT FROM m.most_voted_id
