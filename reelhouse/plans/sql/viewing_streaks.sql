-- with: viewing
WITH days AS (SELECT day, count(*) AS n FROM viewings GROUP BY day),
islands AS (SELECT day, n, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM days)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS n_days,
       CAST(sum(n) AS BIGINT) AS n_views
FROM islands GROUP BY grp
