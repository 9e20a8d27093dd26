-- Facts rebuilt from every export row and every detail row.
detail_ids AS (SELECT DISTINCT title, id FROM detail_rows WHERE title IS NOT NULL),
rebuilt AS (
  SELECT v.title, CAST(v.day AS TIMESTAMP) AS streaming_date, i.id AS id_movie FROM viewings v LEFT JOIN detail_ids i ON i.title = v.title
)
