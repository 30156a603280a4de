-- Every diagnosis code (null once) with its ICD-9 chapter and occurrences.
WITH codes AS (SELECT diag_1 AS code FROM encounters UNION ALL SELECT diag_2 FROM encounters
               UNION ALL SELECT diag_3 FROM encounters)
SELECT code, CAST(CASE WHEN code IS NULL THEN 0 WHEN code LIKE 'V%' THEN 18 WHEN code LIKE 'E%' THEN 19 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 1 AND 139 THEN 1 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 140 AND 239 THEN 2 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 240 AND 279 THEN 3 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 280 AND 289 THEN 4 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 290 AND 319 THEN 5 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 320 AND 389 THEN 6 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 390 AND 459 THEN 7 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 460 AND 519 THEN 8 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 520 AND 579 THEN 9 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 580 AND 629 THEN 10 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 630 AND 679 THEN 11 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 680 AND 709 THEN 12 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 710 AND 739 THEN 13 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 740 AND 759 THEN 14 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 760 AND 779 THEN 15 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 780 AND 799 THEN 16 WHEN TRY_CAST(code AS DOUBLE) BETWEEN 800 AND 999 THEN 17 ELSE 0 END AS INTEGER) AS chapter, CAST(COUNT(*) AS BIGINT) AS rows FROM codes GROUP BY code
