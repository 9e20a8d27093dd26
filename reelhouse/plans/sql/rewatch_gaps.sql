-- with: viewing
SELECT title, count(*) AS n_returns, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, avg(gap) AS avg_gap_days
FROM (SELECT title, day - lag(day) OVER (PARTITION BY title ORDER BY day) AS gap FROM viewings)
WHERE gap IS NOT NULL GROUP BY title
