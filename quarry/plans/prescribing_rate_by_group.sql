-- Prescribing rate with a 95% normal interval per marketing push level and per specialty.
WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1),
y AS (SELECT marketing_push, specialty_x, CASE prescribed WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS y FROM rx),
g AS (SELECT 'marketing_push' AS dimension, marketing_push AS value, COUNT(*) AS n, AVG(y) AS rate, STDDEV_SAMP(y) AS sd
      FROM y WHERE y IS NOT NULL AND marketing_push IS NOT NULL GROUP BY marketing_push
      UNION ALL
      SELECT 'specialty_x', specialty_x, COUNT(*), AVG(y), STDDEV_SAMP(y)
      FROM y WHERE y IS NOT NULL AND specialty_x IS NOT NULL GROUP BY specialty_x),
s AS (SELECT *, CASE WHEN n >= 2 THEN sd / sqrt(n) END AS se FROM g)
SELECT dimension, value, CAST(n AS BIGINT) AS n, rate, se, rate - 1.96 * se AS lo, rate + 1.96 * se AS hi FROM s
