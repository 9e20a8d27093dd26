WITH marks AS (SELECT flow_name, max(last_value) AS mark FROM flow_marks
               WHERE flow_name IN ('ingest', 'transform') AND last_value IS NOT NULL GROUP BY flow_name),
least_mark AS (SELECT CASE WHEN count(*) = 2 THEN min(mark) END AS m FROM marks)
SELECT title, date, min(insert_timestamp) AS insert_timestamp FROM watch_log, least_mark WHERE insert_timestamp < m GROUP BY title, date
UNION ALL
SELECT title, date, insert_timestamp FROM watch_log, least_mark WHERE m IS NULL OR insert_timestamp >= m
