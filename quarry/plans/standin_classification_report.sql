-- Per-class and averaged precision, recall, F1 and support.
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
s AS (SELECT encounter_id, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label,
             (coalesce(number_inpatient, 0) + coalesce(number_emergency, 0)) AS v FROM one),
scored AS (SELECT encounter_id, label, v / (1.0 + v) AS score,
                  CASE WHEN v / (1.0 + v) > 0.5 THEN 1 ELSE 0 END AS predicted FROM s),
c AS (SELECT COUNT(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, COUNT(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM scored),
k AS (SELECT CASE WHEN (tn + fn) > 0 THEN (tn) * 1.0 / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) > 0 THEN (tn) * 1.0 / (tn + fp) ELSE 0.0 END AS r0, CASE WHEN (tp + fp) > 0 THEN (tp) * 1.0 / (tp + fp) ELSE 0.0 END AS p1,
             CASE WHEN (tp + fn) > 0 THEN (tp) * 1.0 / (tp + fn) ELSE 0.0 END AS r1, tn + fp AS s0, tp + fn AS s1, CASE WHEN (tp + fp + tn + fn) > 0 THEN (tp + tn) * 1.0 / (tp + fp + tn + fn) ELSE 0.0 END AS acc FROM c),
f AS (SELECT *, CASE WHEN (p0 + r0) > 0 THEN (2 * p0 * r0) * 1.0 / (p0 + r0) ELSE 0.0 END AS f0, CASE WHEN (p1 + r1) > 0 THEN (2 * p1 * r1) * 1.0 / (p1 + r1) ELSE 0.0 END AS f1 FROM k)
SELECT 'class_0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f UNION ALL
SELECT 'class_1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f UNION ALL
SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f UNION ALL
SELECT 'weighted', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1),
       CAST(s0 + s1 AS BIGINT) FROM f UNION ALL
SELECT 'accuracy', acc, acc, acc, CAST(s0 + s1 AS BIGINT) FROM f
