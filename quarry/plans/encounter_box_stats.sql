-- Box-plot figures per measure and readmission class.
WITH m AS (SELECT 'time_in_hospital' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(time_in_hospital AS DOUBLE) AS value FROM encounters WHERE time_in_hospital IS NOT NULL UNION ALL SELECT 'num_lab_procedures' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(num_lab_procedures AS DOUBLE) AS value FROM encounters WHERE num_lab_procedures IS NOT NULL UNION ALL SELECT 'num_procedures' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(num_procedures AS DOUBLE) AS value FROM encounters WHERE num_procedures IS NOT NULL UNION ALL SELECT 'num_medications' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(num_medications AS DOUBLE) AS value FROM encounters WHERE num_medications IS NOT NULL UNION ALL SELECT 'number_outpatient' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(number_outpatient AS DOUBLE) AS value FROM encounters WHERE number_outpatient IS NOT NULL UNION ALL SELECT 'number_emergency' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(number_emergency AS DOUBLE) AS value FROM encounters WHERE number_emergency IS NOT NULL UNION ALL SELECT 'number_inpatient' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(number_inpatient AS DOUBLE) AS value FROM encounters WHERE number_inpatient IS NOT NULL UNION ALL SELECT 'number_diagnoses' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label, CAST(number_diagnoses AS DOUBLE) AS value FROM encounters WHERE number_diagnoses IS NOT NULL),
s AS (SELECT column_name, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM m GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.column_name, f.label, f.q1, f.median, f.q3,
       MIN(CASE WHEN m.value BETWEEN f.lo AND f.hi THEN m.value END) AS whisker_low,
       MAX(CASE WHEN m.value BETWEEN f.lo AND f.hi THEN m.value END) AS whisker_high,
       CAST(COUNT(*) FILTER (WHERE m.value < f.lo OR m.value > f.hi) AS BIGINT) AS outliers
FROM f JOIN m USING (column_name, label)
GROUP BY f.column_name, f.label, f.q1, f.median, f.q3
