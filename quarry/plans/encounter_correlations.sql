-- Pearson correlation of every ordered pair of measures.
SELECT 'time_in_hospital' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'time_in_hospital' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE time_in_hospital IS NOT NULL) > 0
       THEN CORR(time_in_hospital, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_lab_procedures' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0
       THEN CORR(num_lab_procedures, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_procedures' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(num_procedures) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_procedures IS NOT NULL) > 0
       THEN CORR(num_procedures, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'num_medications' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(num_medications) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_medications IS NOT NULL) > 0
       THEN CORR(num_medications, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_outpatient' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(number_outpatient) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_outpatient IS NOT NULL) > 0
       THEN CORR(number_outpatient, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_emergency' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(number_emergency) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_emergency IS NOT NULL) > 0
       THEN CORR(number_emergency, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
UNION ALL
SELECT 'number_inpatient' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(number_inpatient) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_inpatient IS NOT NULL) > 0
       THEN CORR(number_inpatient, number_diagnoses) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'time_in_hospital' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE time_in_hospital IS NOT NULL) > 0 AND STDDEV_SAMP(time_in_hospital) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, time_in_hospital) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'num_lab_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_lab_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_lab_procedures) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, num_lab_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'num_procedures' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_procedures IS NOT NULL) > 0 AND STDDEV_SAMP(num_procedures) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, num_procedures) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'num_medications' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE num_medications IS NOT NULL) > 0 AND STDDEV_SAMP(num_medications) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, num_medications) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'number_outpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_outpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_outpatient) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, number_outpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'number_emergency' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_emergency IS NOT NULL) > 0 AND STDDEV_SAMP(number_emergency) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, number_emergency) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'number_inpatient' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_inpatient IS NOT NULL) > 0 AND STDDEV_SAMP(number_inpatient) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN CORR(number_diagnoses, number_inpatient) END AS r FROM encounters
UNION ALL
SELECT 'number_diagnoses' AS column_a, 'number_diagnoses' AS column_b,
  CASE WHEN STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_diagnoses IS NOT NULL) > 0 AND STDDEV_SAMP(number_diagnoses) FILTER (WHERE number_diagnoses IS NOT NULL) > 0
       THEN 1.0 END AS r FROM encounters
