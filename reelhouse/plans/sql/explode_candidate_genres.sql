-- with: lookups
SELECT lookup_id, CAST(pos - 1 AS INTEGER) AS pos, c.id AS id, c.title AS title, unnest(c.genre_ids) AS genre_id
FROM candidates
