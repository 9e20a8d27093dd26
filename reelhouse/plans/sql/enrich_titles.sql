-- with: pending
SELECT * FROM enriched
