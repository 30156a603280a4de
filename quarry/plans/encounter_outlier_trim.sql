-- Sequential upper-outlier trimming, one row per step.
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
f1 AS (SELECT quantile_cont(time_in_hospital, 0.25) AS q1, quantile_cont(time_in_hospital, 0.75) AS q3, COUNT(*) AS before FROM one),
t1 AS (SELECT s.* FROM one s, f1 WHERE s.time_in_hospital IS NULL OR s.time_in_hospital <= f1.q3 + 1.5 * (f1.q3 - f1.q1)),
f2 AS (SELECT quantile_cont(num_lab_procedures, 0.25) AS q1, quantile_cont(num_lab_procedures, 0.75) AS q3, COUNT(*) AS before FROM t1),
t2 AS (SELECT s.* FROM t1 s, f2 WHERE s.num_lab_procedures IS NULL OR s.num_lab_procedures <= f2.q3 + 1.5 * (f2.q3 - f2.q1)),
f3 AS (SELECT quantile_cont(num_procedures, 0.25) AS q1, quantile_cont(num_procedures, 0.75) AS q3, COUNT(*) AS before FROM t2),
t3 AS (SELECT s.* FROM t2 s, f3 WHERE s.num_procedures IS NULL OR s.num_procedures <= f3.q3 + 1.5 * (f3.q3 - f3.q1)),
f4 AS (SELECT quantile_cont(num_medications, 0.25) AS q1, quantile_cont(num_medications, 0.75) AS q3, COUNT(*) AS before FROM t3),
t4 AS (SELECT s.* FROM t3 s, f4 WHERE s.num_medications IS NULL OR s.num_medications <= f4.q3 + 1.5 * (f4.q3 - f4.q1)),
f5 AS (SELECT quantile_cont(number_diagnoses, 0.25) AS q1, quantile_cont(number_diagnoses, 0.75) AS q3, COUNT(*) AS before FROM t4),
t5 AS (SELECT s.* FROM t4 s, f5 WHERE s.number_diagnoses IS NULL OR s.number_diagnoses <= f5.q3 + 1.5 * (f5.q3 - f5.q1))
SELECT 1 AS step, 'time_in_hospital' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence, CAST(before - (SELECT COUNT(*) FROM t1) AS BIGINT) AS removed, CAST((SELECT COUNT(*) FROM t1) AS BIGINT) AS remaining FROM f1
UNION ALL
SELECT 2 AS step, 'num_lab_procedures' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence, CAST(before - (SELECT COUNT(*) FROM t2) AS BIGINT) AS removed, CAST((SELECT COUNT(*) FROM t2) AS BIGINT) AS remaining FROM f2
UNION ALL
SELECT 3 AS step, 'num_procedures' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence, CAST(before - (SELECT COUNT(*) FROM t3) AS BIGINT) AS removed, CAST((SELECT COUNT(*) FROM t3) AS BIGINT) AS remaining FROM f3
UNION ALL
SELECT 4 AS step, 'num_medications' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence, CAST(before - (SELECT COUNT(*) FROM t4) AS BIGINT) AS removed, CAST((SELECT COUNT(*) FROM t4) AS BIGINT) AS remaining FROM f4
UNION ALL
SELECT 5 AS step, 'number_diagnoses' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence, CAST(before - (SELECT COUNT(*) FROM t5) AS BIGINT) AS removed, CAST((SELECT COUNT(*) FROM t5) AS BIGINT) AS remaining FROM f5
