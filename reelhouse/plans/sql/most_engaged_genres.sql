-- with: star_model
SELECT genre, n_days, n_titles,
       CAST(rank() OVER (ORDER BY n_days DESC, n_titles DESC) AS INTEGER) AS rank
FROM (SELECT genre, count(DISTINCT streaming_date) AS n_days, count(DISTINCT title) AS n_titles
      FROM serving WHERE genre IS NOT NULL GROUP BY genre)
