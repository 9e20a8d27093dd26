SELECT flow_name, max(last_value) AS last_value
FROM (SELECT flow_name, last_value FROM flow_marks
      UNION ALL SELECT 'transform', TIMESTAMPTZ '2025-01-09 03:00:00.000001+00')
GROUP BY flow_name
