-- with: viewing
SELECT month, CAST(rank AS INTEGER) AS rank, title, n_days FROM (
  SELECT month, title, n_days, row_number() OVER (PARTITION BY month ORDER BY n_days DESC, title) AS rank
  FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month, title, count(*) AS n_days FROM viewings GROUP BY 1, 2))
WHERE rank <= 5
