-- Count and share of each non-null value of every text column.
WITH m AS (UNPIVOT (SELECT "race", "gender", "age", "weight", "discharge_disposition_id", "admission_source_id", "medical_specialty", "diag_1", "diag_2", "diag_3", "max_glu_serum", "A1Cresult", "insulin", "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide", "citoglipton", "glyburide_metformin", "glipizide_metformin", "glimepiride_pioglitazone", "metformin_pioglitazone", "change", "diabetesMed", "readmitted" FROM encounters) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, COUNT(*) AS rows FROM m GROUP BY ALL)
SELECT column_name, value, CAST(rows AS BIGINT) AS rows, rows / SUM(rows) OVER (PARTITION BY column_name) AS share
FROM c
