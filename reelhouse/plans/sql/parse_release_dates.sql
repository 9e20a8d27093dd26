SELECT release_date, CAST(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN try_strptime(release_date, '%Y-%m-%d') END AS TIMESTAMP) AS release_ts
FROM (SELECT DISTINCT release_date FROM detail_rows)
