-- with: lookups
-- with: viewing
-- The latest usable response of each searched title, its genres as distinct non-NULL ids.
latest AS (
  SELECT query_title AS title, lookup_id, pick AS last_voted
  FROM last_pick QUALIFY row_number() OVER (PARTITION BY query_title ORDER BY fetched_at DESC, lookup_id DESC) = 1
),
n_viewings AS (SELECT title, count(*) AS n FROM viewings GROUP BY title)
