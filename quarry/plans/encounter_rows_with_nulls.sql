-- Rows with a null in any column, with the names of those columns in table order.
SELECT encounter_id, patient_nbr, list_filter([CASE WHEN "encounter_id" IS NULL THEN 'encounter_id' END, CASE WHEN "patient_nbr" IS NULL THEN 'patient_nbr' END, CASE WHEN "race" IS NULL THEN 'race' END, CASE WHEN "gender" IS NULL THEN 'gender' END, CASE WHEN "age" IS NULL THEN 'age' END, CASE WHEN "weight" IS NULL THEN 'weight' END, CASE WHEN "discharge_disposition_id" IS NULL THEN 'discharge_disposition_id' END, CASE WHEN "admission_source_id" IS NULL THEN 'admission_source_id' END, CASE WHEN "time_in_hospital" IS NULL THEN 'time_in_hospital' END, CASE WHEN "medical_specialty" IS NULL THEN 'medical_specialty' END, CASE WHEN "num_lab_procedures" IS NULL THEN 'num_lab_procedures' END, CASE WHEN "num_procedures" IS NULL THEN 'num_procedures' END, CASE WHEN "num_medications" IS NULL THEN 'num_medications' END, CASE WHEN "number_outpatient" IS NULL THEN 'number_outpatient' END, CASE WHEN "number_emergency" IS NULL THEN 'number_emergency' END, CASE WHEN "number_inpatient" IS NULL THEN 'number_inpatient' END, CASE WHEN "diag_1" IS NULL THEN 'diag_1' END, CASE WHEN "diag_2" IS NULL THEN 'diag_2' END, CASE WHEN "diag_3" IS NULL THEN 'diag_3' END, CASE WHEN "number_diagnoses" IS NULL THEN 'number_diagnoses' END, CASE WHEN "max_glu_serum" IS NULL THEN 'max_glu_serum' END, CASE WHEN "A1Cresult" IS NULL THEN 'A1Cresult' END, CASE WHEN "insulin" IS NULL THEN 'insulin' END, CASE WHEN "metformin" IS NULL THEN 'metformin' END, CASE WHEN "repaglinide" IS NULL THEN 'repaglinide' END, CASE WHEN "nateglinide" IS NULL THEN 'nateglinide' END, CASE WHEN "chlorpropamide" IS NULL THEN 'chlorpropamide' END, CASE WHEN "glimepiride" IS NULL THEN 'glimepiride' END, CASE WHEN "acetohexamide" IS NULL THEN 'acetohexamide' END, CASE WHEN "glipizide" IS NULL THEN 'glipizide' END, CASE WHEN "glyburide" IS NULL THEN 'glyburide' END, CASE WHEN "tolbutamide" IS NULL THEN 'tolbutamide' END, CASE WHEN "pioglitazone" IS NULL THEN 'pioglitazone' END, CASE WHEN "rosiglitazone" IS NULL THEN 'rosiglitazone' END, CASE WHEN "acarbose" IS NULL THEN 'acarbose' END, CASE WHEN "miglitol" IS NULL THEN 'miglitol' END, CASE WHEN "troglitazone" IS NULL THEN 'troglitazone' END, CASE WHEN "tolazamide" IS NULL THEN 'tolazamide' END, CASE WHEN "examide" IS NULL THEN 'examide' END, CASE WHEN "citoglipton" IS NULL THEN 'citoglipton' END, CASE WHEN "glyburide_metformin" IS NULL THEN 'glyburide_metformin' END, CASE WHEN "glipizide_metformin" IS NULL THEN 'glipizide_metformin' END, CASE WHEN "glimepiride_pioglitazone" IS NULL THEN 'glimepiride_pioglitazone' END, CASE WHEN "metformin_pioglitazone" IS NULL THEN 'metformin_pioglitazone' END, CASE WHEN "change" IS NULL THEN 'change' END, CASE WHEN "diabetesMed" IS NULL THEN 'diabetesMed' END, CASE WHEN "readmitted" IS NULL THEN 'readmitted' END], lambda x: x IS NOT NULL) AS null_columns
FROM encounters WHERE "encounter_id" IS NULL OR "patient_nbr" IS NULL OR "race" IS NULL OR "gender" IS NULL OR "age" IS NULL OR "weight" IS NULL OR "discharge_disposition_id" IS NULL OR "admission_source_id" IS NULL OR "time_in_hospital" IS NULL OR "medical_specialty" IS NULL OR "num_lab_procedures" IS NULL OR "num_procedures" IS NULL OR "num_medications" IS NULL OR "number_outpatient" IS NULL OR "number_emergency" IS NULL OR "number_inpatient" IS NULL OR "diag_1" IS NULL OR "diag_2" IS NULL OR "diag_3" IS NULL OR "number_diagnoses" IS NULL OR "max_glu_serum" IS NULL OR "A1Cresult" IS NULL OR "insulin" IS NULL OR "metformin" IS NULL OR "repaglinide" IS NULL OR "nateglinide" IS NULL OR "chlorpropamide" IS NULL OR "glimepiride" IS NULL OR "acetohexamide" IS NULL OR "glipizide" IS NULL OR "glyburide" IS NULL OR "tolbutamide" IS NULL OR "pioglitazone" IS NULL OR "rosiglitazone" IS NULL OR "acarbose" IS NULL OR "miglitol" IS NULL OR "troglitazone" IS NULL OR "tolazamide" IS NULL OR "examide" IS NULL OR "citoglipton" IS NULL OR "glyburide_metformin" IS NULL OR "glipizide_metformin" IS NULL OR "glimepiride_pioglitazone" IS NULL OR "metformin_pioglitazone" IS NULL OR "change" IS NULL OR "diabetesMed" IS NULL OR "readmitted" IS NULL
