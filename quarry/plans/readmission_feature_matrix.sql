-- The readmission model's features in long form, plus the label.
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
known AS (SELECT * FROM one WHERE diag_2 IS DISTINCT FROM '?' AND diag_3 IS DISTINCT FROM '?'),
f1 AS (SELECT quantile_cont(time_in_hospital, 0.25) AS q1, quantile_cont(time_in_hospital, 0.75) AS q3, COUNT(*) AS before FROM known),
t1 AS (SELECT s.* FROM known s, f1 WHERE s.time_in_hospital IS NULL OR s.time_in_hospital <= f1.q3 + 1.5 * (f1.q3 - f1.q1)),
f2 AS (SELECT quantile_cont(num_lab_procedures, 0.25) AS q1, quantile_cont(num_lab_procedures, 0.75) AS q3, COUNT(*) AS before FROM t1),
t2 AS (SELECT s.* FROM t1 s, f2 WHERE s.num_lab_procedures IS NULL OR s.num_lab_procedures <= f2.q3 + 1.5 * (f2.q3 - f2.q1)),
f3 AS (SELECT quantile_cont(num_procedures, 0.25) AS q1, quantile_cont(num_procedures, 0.75) AS q3, COUNT(*) AS before FROM t2),
t3 AS (SELECT s.* FROM t2 s, f3 WHERE s.num_procedures IS NULL OR s.num_procedures <= f3.q3 + 1.5 * (f3.q3 - f3.q1)),
f4 AS (SELECT quantile_cont(num_medications, 0.25) AS q1, quantile_cont(num_medications, 0.75) AS q3, COUNT(*) AS before FROM t3),
t4 AS (SELECT s.* FROM t3 s, f4 WHERE s.num_medications IS NULL OR s.num_medications <= f4.q3 + 1.5 * (f4.q3 - f4.q1)),
f5 AS (SELECT quantile_cont(number_diagnoses, 0.25) AS q1, quantile_cont(number_diagnoses, 0.75) AS q3, COUNT(*) AS before FROM t4),
t5 AS (SELECT s.* FROM t4 s, f5 WHERE s.number_diagnoses IS NULL OR s.number_diagnoses <= f5.q3 + 1.5 * (f5.q3 - f5.q1)),
capped AS (SELECT * FROM t5 WHERE number_emergency <= 2 AND number_outpatient <= 4 AND number_inpatient <= 4),
clean AS (SELECT *, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label FROM capped),
cat AS (SELECT encounter_id, col, v FROM clean UNPIVOT INCLUDE NULLS (v FOR col IN ("race", "age", "discharge_disposition_id", "admission_source_id", "insulin", "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide", "citoglipton", "glyburide_metformin", "glipizide_metformin", "glimepiride_pioglitazone", "metformin_pioglitazone", "change", "diabetesMed"))),
levels AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS r
           FROM (SELECT DISTINCT col, v FROM cat WHERE v IS NOT NULL))
SELECT c.encounter_id, l.col || '_' || l.v AS feature, CASE WHEN c.v = l.v THEN 1.0 ELSE 0.0 END AS value
FROM cat c JOIN levels l ON c.col = l.col WHERE l.r > 1
UNION ALL
SELECT encounter_id, 'diag_1', CAST(CASE WHEN "diag_1" IS NULL THEN 0 WHEN "diag_1" LIKE 'V%' THEN 18 WHEN "diag_1" LIKE 'E%' THEN 19 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 1 AND 139 THEN 1 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 140 AND 239 THEN 2 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 240 AND 279 THEN 3 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 280 AND 289 THEN 4 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 290 AND 319 THEN 5 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 320 AND 389 THEN 6 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 390 AND 459 THEN 7 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 460 AND 519 THEN 8 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 520 AND 579 THEN 9 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 580 AND 629 THEN 10 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 630 AND 679 THEN 11 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 680 AND 709 THEN 12 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 710 AND 739 THEN 13 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 740 AND 759 THEN 14 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 760 AND 779 THEN 15 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 780 AND 799 THEN 16 WHEN TRY_CAST("diag_1" AS DOUBLE) BETWEEN 800 AND 999 THEN 17 ELSE 0 END AS DOUBLE) FROM clean
UNION ALL
SELECT encounter_id, 'diag_2', CAST(CASE WHEN "diag_2" IS NULL THEN 0 WHEN "diag_2" LIKE 'V%' THEN 18 WHEN "diag_2" LIKE 'E%' THEN 19 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 1 AND 139 THEN 1 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 140 AND 239 THEN 2 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 240 AND 279 THEN 3 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 280 AND 289 THEN 4 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 290 AND 319 THEN 5 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 320 AND 389 THEN 6 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 390 AND 459 THEN 7 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 460 AND 519 THEN 8 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 520 AND 579 THEN 9 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 580 AND 629 THEN 10 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 630 AND 679 THEN 11 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 680 AND 709 THEN 12 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 710 AND 739 THEN 13 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 740 AND 759 THEN 14 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 760 AND 779 THEN 15 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 780 AND 799 THEN 16 WHEN TRY_CAST("diag_2" AS DOUBLE) BETWEEN 800 AND 999 THEN 17 ELSE 0 END AS DOUBLE) FROM clean
UNION ALL
SELECT encounter_id, 'diag_3', CAST(CASE WHEN "diag_3" IS NULL THEN 0 WHEN "diag_3" LIKE 'V%' THEN 18 WHEN "diag_3" LIKE 'E%' THEN 19 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 1 AND 139 THEN 1 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 140 AND 239 THEN 2 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 240 AND 279 THEN 3 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 280 AND 289 THEN 4 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 290 AND 319 THEN 5 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 320 AND 389 THEN 6 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 390 AND 459 THEN 7 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 460 AND 519 THEN 8 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 520 AND 579 THEN 9 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 580 AND 629 THEN 10 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 630 AND 679 THEN 11 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 680 AND 709 THEN 12 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 710 AND 739 THEN 13 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 740 AND 759 THEN 14 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 760 AND 779 THEN 15 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 780 AND 799 THEN 16 WHEN TRY_CAST("diag_3" AS DOUBLE) BETWEEN 800 AND 999 THEN 17 ELSE 0 END AS DOUBLE) FROM clean
UNION ALL
SELECT encounter_id, 'time_in_hospital' AS feature, CASE WHEN (SELECT MAX(time_in_hospital) - MIN(time_in_hospital) FROM clean) = 0 THEN CASE WHEN time_in_hospital IS NULL THEN NULL ELSE 0.0 END ELSE (time_in_hospital - (SELECT MIN(time_in_hospital) FROM clean)) * 1.0 / (SELECT MAX(time_in_hospital) - MIN(time_in_hospital) FROM clean) END AS value FROM clean
UNION ALL
SELECT encounter_id, 'num_lab_procedures' AS feature, CASE WHEN (SELECT MAX(num_lab_procedures) - MIN(num_lab_procedures) FROM clean) = 0 THEN CASE WHEN num_lab_procedures IS NULL THEN NULL ELSE 0.0 END ELSE (num_lab_procedures - (SELECT MIN(num_lab_procedures) FROM clean)) * 1.0 / (SELECT MAX(num_lab_procedures) - MIN(num_lab_procedures) FROM clean) END AS value FROM clean
UNION ALL
SELECT encounter_id, 'num_medications' AS feature, CASE WHEN (SELECT MAX(num_medications) - MIN(num_medications) FROM clean) = 0 THEN CASE WHEN num_medications IS NULL THEN NULL ELSE 0.0 END ELSE (num_medications - (SELECT MIN(num_medications) FROM clean)) * 1.0 / (SELECT MAX(num_medications) - MIN(num_medications) FROM clean) END AS value FROM clean
UNION ALL
SELECT encounter_id, 'number_inpatient' AS feature, CASE WHEN (SELECT MAX(number_inpatient) - MIN(number_inpatient) FROM clean) = 0 THEN CASE WHEN number_inpatient IS NULL THEN NULL ELSE 0.0 END ELSE (number_inpatient - (SELECT MIN(number_inpatient) FROM clean)) * 1.0 / (SELECT MAX(number_inpatient) - MIN(number_inpatient) FROM clean) END AS value FROM clean
UNION ALL
SELECT encounter_id, 'number_diagnoses' AS feature, CASE WHEN (SELECT MAX(number_diagnoses) - MIN(number_diagnoses) FROM clean) = 0 THEN CASE WHEN number_diagnoses IS NULL THEN NULL ELSE 0.0 END ELSE (number_diagnoses - (SELECT MIN(number_diagnoses) FROM clean)) * 1.0 / (SELECT MAX(number_diagnoses) - MIN(number_diagnoses) FROM clean) END AS value FROM clean
UNION ALL
SELECT encounter_id, 'readmitted', CAST(label AS DOUBLE) FROM clean
