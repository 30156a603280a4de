-- One feature row per doctor from deduplicated prescription events.
WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1),
pushes AS (SELECT doctor_id, marketing_push, COUNT(*) AS n FROM rx WHERE marketing_push IS NOT NULL GROUP BY ALL),
mode AS (SELECT doctor_id, arg_min(marketing_push, (-n, marketing_push)) AS marketing_push FROM pushes GROUP BY doctor_id)
SELECT doctor_id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       AVG(CASE prescribed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS prescribed_rate,
       arg_min(age, (recorded_at, rx_id)) FILTER (WHERE age IS NOT NULL) AS age,
       arg_min(gender, (recorded_at, rx_id)) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_min(specialty_x, (recorded_at, rx_id)) FILTER (WHERE specialty_x IS NOT NULL) AS specialty_x,
       arg_min(years_experience, (recorded_at, rx_id)) FILTER (WHERE years_experience IS NOT NULL) AS years_experience,
       arg_min(location, (recorded_at, rx_id)) FILTER (WHERE location IS NOT NULL) AS location,
       arg_min(hospital_affiliation, (recorded_at, rx_id)) FILTER (WHERE hospital_affiliation IS NOT NULL) AS hospital_affiliation,
       arg_min(num_patients_per_day, (recorded_at, rx_id)) FILTER (WHERE num_patients_per_day IS NOT NULL) AS num_patients_per_day,
       arg_min(prescription_volume, (recorded_at, rx_id)) FILTER (WHERE prescription_volume IS NOT NULL) AS prescription_volume,
       arg_min(attended_drug_seminar, (recorded_at, rx_id)) FILTER (WHERE attended_drug_seminar IS NOT NULL) AS attended_drug_seminar,
       arg_min(received_sample, (recorded_at, rx_id)) FILTER (WHERE received_sample IS NOT NULL) AS received_sample,
       arg_min(drug_price_sensitivity, (recorded_at, rx_id)) FILTER (WHERE drug_price_sensitivity IS NOT NULL) AS drug_price_sensitivity,
       arg_min(trust_in_pharma, (recorded_at, rx_id)) FILTER (WHERE trust_in_pharma IS NOT NULL) AS trust_in_pharma,
       AVG(average_cost_eur) AS average_cost_eur, AVG(efficacy_rating) AS efficacy_rating, AVG(side_effect_score) AS side_effect_score,
       (SELECT m.marketing_push FROM mode m WHERE m.doctor_id = rx.doctor_id) AS marketing_push,
       AVG(CASE WHEN received_sample IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS sample_received_ratio,
       AVG(CASE WHEN attended_drug_seminar IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END) AS seminar_attended_ratio
FROM rx GROUP BY doctor_id
