-- Every extra copy of a fully repeated row.
SELECT t.* EXCLUDE (copies)
FROM (SELECT *, COUNT(*) AS copies FROM encounters GROUP BY ALL) t, generate_series(1, t.copies - 1) g
