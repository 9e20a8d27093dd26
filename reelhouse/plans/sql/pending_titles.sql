-- with: pending
SELECT title, date FROM pending
