-- Count, mean, sample std, min, interpolated quartiles, max per measure.
SELECT 'time_in_hospital' AS column_name, CAST(COUNT(time_in_hospital) AS BIGINT) AS count, AVG(time_in_hospital) AS mean,
       STDDEV_SAMP(time_in_hospital) AS std, CAST(MIN(time_in_hospital) AS DOUBLE) AS min, quantile_cont(time_in_hospital, 0.25) AS q1,
       quantile_cont(time_in_hospital, 0.5) AS median, quantile_cont(time_in_hospital, 0.75) AS q3, CAST(MAX(time_in_hospital) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_name, CAST(COUNT(num_lab_procedures) AS BIGINT) AS count, AVG(num_lab_procedures) AS mean,
       STDDEV_SAMP(num_lab_procedures) AS std, CAST(MIN(num_lab_procedures) AS DOUBLE) AS min, quantile_cont(num_lab_procedures, 0.25) AS q1,
       quantile_cont(num_lab_procedures, 0.5) AS median, quantile_cont(num_lab_procedures, 0.75) AS q3, CAST(MAX(num_lab_procedures) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_name, CAST(COUNT(num_procedures) AS BIGINT) AS count, AVG(num_procedures) AS mean,
       STDDEV_SAMP(num_procedures) AS std, CAST(MIN(num_procedures) AS DOUBLE) AS min, quantile_cont(num_procedures, 0.25) AS q1,
       quantile_cont(num_procedures, 0.5) AS median, quantile_cont(num_procedures, 0.75) AS q3, CAST(MAX(num_procedures) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'num_medications' AS column_name, CAST(COUNT(num_medications) AS BIGINT) AS count, AVG(num_medications) AS mean,
       STDDEV_SAMP(num_medications) AS std, CAST(MIN(num_medications) AS DOUBLE) AS min, quantile_cont(num_medications, 0.25) AS q1,
       quantile_cont(num_medications, 0.5) AS median, quantile_cont(num_medications, 0.75) AS q3, CAST(MAX(num_medications) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_name, CAST(COUNT(number_outpatient) AS BIGINT) AS count, AVG(number_outpatient) AS mean,
       STDDEV_SAMP(number_outpatient) AS std, CAST(MIN(number_outpatient) AS DOUBLE) AS min, quantile_cont(number_outpatient, 0.25) AS q1,
       quantile_cont(number_outpatient, 0.5) AS median, quantile_cont(number_outpatient, 0.75) AS q3, CAST(MAX(number_outpatient) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_name, CAST(COUNT(number_emergency) AS BIGINT) AS count, AVG(number_emergency) AS mean,
       STDDEV_SAMP(number_emergency) AS std, CAST(MIN(number_emergency) AS DOUBLE) AS min, quantile_cont(number_emergency, 0.25) AS q1,
       quantile_cont(number_emergency, 0.5) AS median, quantile_cont(number_emergency, 0.75) AS q3, CAST(MAX(number_emergency) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_name, CAST(COUNT(number_inpatient) AS BIGINT) AS count, AVG(number_inpatient) AS mean,
       STDDEV_SAMP(number_inpatient) AS std, CAST(MIN(number_inpatient) AS DOUBLE) AS min, quantile_cont(number_inpatient, 0.25) AS q1,
       quantile_cont(number_inpatient, 0.5) AS median, quantile_cont(number_inpatient, 0.75) AS q3, CAST(MAX(number_inpatient) AS DOUBLE) AS max
FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_name, CAST(COUNT(number_diagnoses) AS BIGINT) AS count, AVG(number_diagnoses) AS mean,
       STDDEV_SAMP(number_diagnoses) AS std, CAST(MIN(number_diagnoses) AS DOUBLE) AS min, quantile_cont(number_diagnoses, 0.25) AS q1,
       quantile_cont(number_diagnoses, 0.5) AS median, quantile_cont(number_diagnoses, 0.75) AS q3, CAST(MAX(number_diagnoses) AS DOUBLE) AS max
FROM encounters
