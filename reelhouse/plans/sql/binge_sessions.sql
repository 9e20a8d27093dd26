-- with: viewing
WITH episodes AS (
  SELECT title, day, regexp_extract(title, '^(.*?): Season ([0-9]+)(:|$)', 1) AS "show"
  FROM viewings WHERE regexp_matches(title, '^(.*?): Season ([0-9]+)(:|$)')),
per_day AS (SELECT "show", day, count(*) AS n FROM episodes GROUP BY "show", day),
islands AS (
  SELECT "show", day, n, day - CAST(row_number() OVER (PARTITION BY "show" ORDER BY day) AS INTEGER) AS grp
  FROM per_day)
SELECT i."show", min(i.day) AS start_day, max(i.day) AS end_day,
       CAST(max(i.day) - min(i.day) + 1 AS INTEGER) AS n_days,
       (SELECT count(DISTINCT e.title) FROM episodes e JOIN islands j ON j."show" = e."show" AND j.day = e.day
        WHERE j."show" = i."show" AND j.grp = i.grp) AS n_episodes,
       CAST(sum(i.n) AS BIGINT) AS n_views
FROM islands i GROUP BY i."show", i.grp
