-- One row per doctor; the latest updated_at wins.
SELECT * FROM doctors
QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY updated_at DESC, age DESC, gender DESC, specialty DESC,
        years_experience DESC, location DESC, hospital_affiliation DESC, num_patients_per_day DESC,
        prescription_volume DESC, attended_drug_seminar DESC, received_sample DESC, drug_price_sensitivity DESC,
        trust_in_pharma DESC) = 1
