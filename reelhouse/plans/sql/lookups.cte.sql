-- Usable search calls (status 200, body parsing to a results array) with their parsed candidates.
usable AS (
  SELECT lookup_id, query_title, fetched_at,
         from_json(json_extract(body, '$.results'),
                   '[{"adult":"BOOLEAN","backdrop_path":"VARCHAR","genre_ids":["BIGINT"],"id":"BIGINT","original_language":"VARCHAR","original_title":"VARCHAR","overview":"VARCHAR","popularity":"DOUBLE","poster_path":"VARCHAR","release_date":"VARCHAR","title":"VARCHAR","video":"BOOLEAN","vote_average":"DOUBLE","vote_count":"BIGINT"}]') AS results
  FROM title_lookups
  WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
voted AS (
  SELECT lookup_id, query_title, fetched_at, results,
         list_filter(results, lambda c: coalesce(c.vote_count > 0 OR (c.vote_count = 0 AND c.vote_average > 0), false)) AS voted
  FROM usable
),
last_pick AS (SELECT lookup_id, query_title, fetched_at, results, voted[-1] AS pick FROM voted),
candidates AS (
  SELECT lookup_id, unnest(results) AS c, generate_subscripts(results, 1) AS pos FROM usable
),
most_pick AS (
  SELECT lookup_id, c.id AS most_voted_id FROM (
    SELECT lookup_id, c, row_number() OVER (PARTITION BY lookup_id ORDER BY c.vote_count DESC,
                                            c.vote_average DESC NULLS LAST, pos) AS rn
    FROM candidates
    WHERE coalesce(c.vote_count > 0 OR (c.vote_count = 0 AND c.vote_average > 0), false))
  WHERE rn = 1
)
