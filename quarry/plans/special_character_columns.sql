-- Text columns holding a character other than a letter, digit or white space.
SELECT * FROM (
SELECT 'race' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("race") AS example
FROM encounters WHERE regexp_matches("race", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("gender") AS example
FROM encounters WHERE regexp_matches("gender", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'age' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("age") AS example
FROM encounters WHERE regexp_matches("age", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'weight' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("weight") AS example
FROM encounters WHERE regexp_matches("weight", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'discharge_disposition_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("discharge_disposition_id") AS example
FROM encounters WHERE regexp_matches("discharge_disposition_id", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'admission_source_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("admission_source_id") AS example
FROM encounters WHERE regexp_matches("admission_source_id", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'medical_specialty' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("medical_specialty") AS example
FROM encounters WHERE regexp_matches("medical_specialty", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'diag_1' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("diag_1") AS example
FROM encounters WHERE regexp_matches("diag_1", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'diag_2' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("diag_2") AS example
FROM encounters WHERE regexp_matches("diag_2", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'diag_3' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("diag_3") AS example
FROM encounters WHERE regexp_matches("diag_3", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'max_glu_serum' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("max_glu_serum") AS example
FROM encounters WHERE regexp_matches("max_glu_serum", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'A1Cresult' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("A1Cresult") AS example
FROM encounters WHERE regexp_matches("A1Cresult", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'insulin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("insulin") AS example
FROM encounters WHERE regexp_matches("insulin", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'metformin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("metformin") AS example
FROM encounters WHERE regexp_matches("metformin", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'repaglinide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("repaglinide") AS example
FROM encounters WHERE regexp_matches("repaglinide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'nateglinide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("nateglinide") AS example
FROM encounters WHERE regexp_matches("nateglinide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'chlorpropamide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("chlorpropamide") AS example
FROM encounters WHERE regexp_matches("chlorpropamide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glimepiride' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glimepiride") AS example
FROM encounters WHERE regexp_matches("glimepiride", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'acetohexamide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("acetohexamide") AS example
FROM encounters WHERE regexp_matches("acetohexamide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glipizide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glipizide") AS example
FROM encounters WHERE regexp_matches("glipizide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glyburide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glyburide") AS example
FROM encounters WHERE regexp_matches("glyburide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'tolbutamide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("tolbutamide") AS example
FROM encounters WHERE regexp_matches("tolbutamide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'pioglitazone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("pioglitazone") AS example
FROM encounters WHERE regexp_matches("pioglitazone", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'rosiglitazone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("rosiglitazone") AS example
FROM encounters WHERE regexp_matches("rosiglitazone", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'acarbose' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("acarbose") AS example
FROM encounters WHERE regexp_matches("acarbose", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'miglitol' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("miglitol") AS example
FROM encounters WHERE regexp_matches("miglitol", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'troglitazone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("troglitazone") AS example
FROM encounters WHERE regexp_matches("troglitazone", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'tolazamide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("tolazamide") AS example
FROM encounters WHERE regexp_matches("tolazamide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'examide' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("examide") AS example
FROM encounters WHERE regexp_matches("examide", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'citoglipton' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("citoglipton") AS example
FROM encounters WHERE regexp_matches("citoglipton", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glyburide_metformin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glyburide_metformin") AS example
FROM encounters WHERE regexp_matches("glyburide_metformin", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glipizide_metformin' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glipizide_metformin") AS example
FROM encounters WHERE regexp_matches("glipizide_metformin", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'glimepiride_pioglitazone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("glimepiride_pioglitazone") AS example
FROM encounters WHERE regexp_matches("glimepiride_pioglitazone", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'metformin_pioglitazone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("metformin_pioglitazone") AS example
FROM encounters WHERE regexp_matches("metformin_pioglitazone", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'change' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("change") AS example
FROM encounters WHERE regexp_matches("change", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'diabetesMed' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("diabetesMed") AS example
FROM encounters WHERE regexp_matches("diabetesMed", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
UNION ALL
SELECT 'readmitted' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows_matching, MIN("readmitted") AS example
FROM encounters WHERE regexp_matches("readmitted", '[^a-zA-Z0-9\s\pZ\x{0B}\x{85}]')
) WHERE rows_matching > 0
