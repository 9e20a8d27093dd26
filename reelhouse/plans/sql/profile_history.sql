SELECT count(*) AS n_rows, 2 AS n_cols, count(*) FILTER (WHERE contains(title, 'Limited Series')) AS n_limited
FROM watch_log
