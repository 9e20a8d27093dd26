-- with: pending
-- The detail rows once the day's look-ups have been added to them.
detail_rows AS (SELECT * FROM main.detail_rows UNION ALL SELECT * FROM enriched)
