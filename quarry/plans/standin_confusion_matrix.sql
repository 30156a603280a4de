-- Confusion counts of the stand-in predictor.
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
s AS (SELECT encounter_id, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label,
             (coalesce(number_inpatient, 0) + coalesce(number_emergency, 0)) AS v FROM one),
scored AS (SELECT encounter_id, label, v / (1.0 + v) AS score,
                  CASE WHEN v / (1.0 + v) > 0.5 THEN 1 ELSE 0 END AS predicted FROM s),
c AS (SELECT COUNT(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, COUNT(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM scored)
SELECT 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS rows FROM c UNION ALL
SELECT 0, 1, CAST(fp AS BIGINT) FROM c UNION ALL SELECT 1, 0, CAST(fn AS BIGINT) FROM c UNION ALL SELECT 1, 1, CAST(tp AS BIGINT) FROM c
