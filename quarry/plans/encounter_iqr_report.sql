-- Quartiles, fences and counts above the upper fence per measure.
SELECT 'time_in_hospital' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE time_in_hospital > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE time_in_hospital > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(time_in_hospital, 0.25) AS q1, quantile_cont(time_in_hospital, 0.75) AS q3, COUNT(time_in_hospital) AS n FROM encounters)
UNION ALL
SELECT 'num_lab_procedures' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE num_lab_procedures > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE num_lab_procedures > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(num_lab_procedures, 0.25) AS q1, quantile_cont(num_lab_procedures, 0.75) AS q3, COUNT(num_lab_procedures) AS n FROM encounters)
UNION ALL
SELECT 'num_procedures' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE num_procedures > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE num_procedures > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(num_procedures, 0.25) AS q1, quantile_cont(num_procedures, 0.75) AS q3, COUNT(num_procedures) AS n FROM encounters)
UNION ALL
SELECT 'num_medications' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE num_medications > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE num_medications > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(num_medications, 0.25) AS q1, quantile_cont(num_medications, 0.75) AS q3, COUNT(num_medications) AS n FROM encounters)
UNION ALL
SELECT 'number_outpatient' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE number_outpatient > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE number_outpatient > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(number_outpatient, 0.25) AS q1, quantile_cont(number_outpatient, 0.75) AS q3, COUNT(number_outpatient) AS n FROM encounters)
UNION ALL
SELECT 'number_emergency' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE number_emergency > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE number_emergency > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(number_emergency, 0.25) AS q1, quantile_cont(number_emergency, 0.75) AS q3, COUNT(number_emergency) AS n FROM encounters)
UNION ALL
SELECT 'number_inpatient' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE number_inpatient > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE number_inpatient > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(number_inpatient, 0.25) AS q1, quantile_cont(number_inpatient, 0.75) AS q3, COUNT(number_inpatient) AS n FROM encounters)
UNION ALL
SELECT 'number_diagnoses' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       CAST((SELECT COUNT(*) FROM encounters WHERE number_diagnoses > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS above,
       100.0 * (SELECT COUNT(*) FROM encounters WHERE number_diagnoses > q3 + 1.5 * (q3 - q1)) / n AS above_pct
FROM (SELECT quantile_cont(number_diagnoses, 0.25) AS q1, quantile_cont(number_diagnoses, 0.75) AS q3, COUNT(number_diagnoses) AS n FROM encounters)
