SELECT genre_ids, TRY_CAST(trunc(TRY_CAST(genre_ids AS DECIMAL(38, 10))) AS BIGINT) AS id_genre
FROM (SELECT DISTINCT genre_ids FROM detail_rows)
