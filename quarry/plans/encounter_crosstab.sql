-- Rows per (text column, value, readmission class), zero cells included.
WITH m AS (UNPIVOT (SELECT CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, "race", "gender", "age", "weight", "discharge_disposition_id", "admission_source_id", "medical_specialty", "max_glu_serum", "A1Cresult", "insulin", "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide", "citoglipton", "glyburide_metformin", "glipizide_metformin", "glimepiride_pioglitazone", "metformin_pioglitazone", "change", "diabetesMed" FROM encounters)
           ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE value),
v AS (SELECT DISTINCT column_name, value FROM m),
l AS (SELECT * FROM (VALUES (0), (1)) t(label))
SELECT v.column_name, v.value, l.label, CAST(COUNT(m.value) AS BIGINT) AS rows
FROM v CROSS JOIN l LEFT JOIN m ON m.column_name = v.column_name AND m.value = v.value AND m.label = l.label
GROUP BY ALL
