-- Per doctor and drug type: distinct events, prescribing rate and mean cost.
WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1)
SELECT doctor_id, drug_type, CAST(COUNT(*) AS BIGINT) AS events,
       AVG(CASE prescribed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END) AS prescribed_rate,
       AVG(average_cost_eur) AS mean_cost_eur
FROM rx GROUP BY ALL
