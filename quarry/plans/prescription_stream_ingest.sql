-- One row per distinct rx_id, as read.
SELECT rx_id, doctor_id, drug_name, prescribed, recorded_at, ingested_at
FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1
