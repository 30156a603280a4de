-- Precision-recall points at every distinct stand-in score, plus (recall 0, precision 1).
WITH one AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
s AS (SELECT encounter_id, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label,
             (coalesce(number_inpatient, 0) + coalesce(number_emergency, 0)) AS v FROM one),
scored AS (SELECT encounter_id, label, v / (1.0 + v) AS score,
                  CASE WHEN v / (1.0 + v) > 0.5 THEN 1 ELSE 0 END AS predicted FROM s),
per AS (SELECT score AS t, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY score),
tot AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM per),
tl AS (SELECT t, pos, neg, SUM(pos) OVER (ORDER BY t DESC) AS tail_pos, SUM(neg) OVER (ORDER BY t DESC) AS tail_neg FROM per)
SELECT t AS threshold, tail_pos / (tail_pos + tail_neg) AS precision, CASE WHEN P > 0 THEN tail_pos / P END AS recall FROM tl, tot
UNION ALL
SELECT NULL, 1.0, 0.0
