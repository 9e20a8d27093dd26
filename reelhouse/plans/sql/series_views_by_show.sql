-- with: viewing
SELECT "show", count(*) AS n_views, count(DISTINCT season) AS n_seasons, count(DISTINCT title) AS n_episodes,
       count(DISTINCT day) AS n_days
FROM (SELECT title, day,
             regexp_extract(title, '^(.*?): Season ([0-9]+)(:|$)', 1) AS "show",
             ltrim(regexp_extract(title, '^(.*?): Season ([0-9]+)(:|$)', 2), '0') AS season
      FROM viewings WHERE regexp_matches(title, '^(.*?): Season ([0-9]+)(:|$)'))
GROUP BY "show"
