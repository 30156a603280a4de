-- Distinct events per doctor and calendar day of recorded_at, with the Yes / No split.
WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1)
SELECT doctor_id, CAST(recorded_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE prescribed = 'Yes') AS BIGINT) AS prescribed_yes,
       CAST(COUNT(*) FILTER (WHERE prescribed = 'No') AS BIGINT) AS prescribed_no
FROM rx GROUP BY ALL
