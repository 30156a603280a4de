-- The cleaned study table.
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
capped AS (SELECT * FROM t5 WHERE number_emergency <= 2 AND number_outpatient <= 4 AND number_inpatient <= 4)
SELECT "encounter_id", "race", "age", "discharge_disposition_id", "admission_source_id", "insulin", "diag_1", "diag_2", "diag_3", "time_in_hospital", "num_lab_procedures", "num_medications", "number_inpatient", "number_diagnoses", "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide", "citoglipton", "glyburide_metformin", "glipizide_metformin", "glimepiride_pioglitazone", "metformin_pioglitazone", "change", "diabetesMed", CAST(CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS INTEGER) AS readmitted FROM capped
