-- Accuracy and class-1 precision, recall, F1 of the stand-in predictor.
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
s AS (SELECT encounter_id, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label,
             (coalesce(number_inpatient, 0) + coalesce(number_emergency, 0)) AS v FROM one),
scored AS (SELECT encounter_id, label, v / (1.0 + v) AS score,
                  CASE WHEN v / (1.0 + v) > 0.5 THEN 1 ELSE 0 END AS predicted FROM s),
c AS (SELECT COUNT(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, COUNT(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM scored),
m AS (SELECT CASE WHEN (tp + fp + tn + fn) > 0 THEN (tp + tn) * 1.0 / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy, CASE WHEN (tp + fp) > 0 THEN (tp) * 1.0 / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN (tp + fn) > 0 THEN (tp) * 1.0 / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT accuracy, precision, recall, CASE WHEN (precision + recall) > 0 THEN (2 * precision * recall) * 1.0 / (precision + recall) ELSE 0.0 END AS f1 FROM m
