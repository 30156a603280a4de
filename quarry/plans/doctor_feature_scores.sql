-- The fifteen doctor features with the largest one-way ANOVA F against the prescriber label.
WITH roll AS (WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1),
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
FROM rx GROUP BY doctor_id),
lab AS (SELECT doctor_id, CASE WHEN prescribed_rate > (SELECT quantile_cont(prescribed_rate, 0.5) FROM roll) THEN 1 ELSE 0 END AS y
        FROM roll),
fm AS (WITH roll AS (WITH rx AS (SELECT * FROM prescriptions QUALIFY row_number() OVER (PARTITION BY rx_id) = 1),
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
FROM rx GROUP BY doctor_id),
numsrc AS (SELECT doctor_id, CAST(age AS DOUBLE) AS age, CAST(years_experience AS DOUBLE) AS years_experience, CAST(num_patients_per_day AS DOUBLE) AS num_patients_per_day, CAST(prescription_volume AS DOUBLE) AS prescription_volume, CAST(drug_price_sensitivity AS DOUBLE) AS drug_price_sensitivity, CAST(trust_in_pharma AS DOUBLE) AS trust_in_pharma, CAST(average_cost_eur AS DOUBLE) AS average_cost_eur, CAST(efficacy_rating AS DOUBLE) AS efficacy_rating, CAST(side_effect_score AS DOUBLE) AS side_effect_score, CAST(sample_received_ratio AS DOUBLE) AS sample_received_ratio, CAST(seminar_attended_ratio AS DOUBLE) AS seminar_attended_ratio FROM roll),
num AS (SELECT * FROM numsrc UNPIVOT INCLUDE NULLS (x FOR feature IN (age, years_experience, num_patients_per_day, prescription_volume, drug_price_sensitivity, trust_in_pharma, average_cost_eur, efficacy_rating, side_effect_score, sample_received_ratio, seminar_attended_ratio))),
st AS (SELECT feature, AVG(x) AS m, STDDEV_POP(x) AS sd FROM num GROUP BY feature),
catsrc AS (SELECT doctor_id, gender, specialty_x, location, hospital_affiliation, attended_drug_seminar, received_sample, marketing_push FROM roll),
cat AS (SELECT * FROM catsrc UNPIVOT INCLUDE NULLS (v FOR col IN (gender, specialty_x, location, hospital_affiliation, attended_drug_seminar, received_sample, marketing_push))),
levels AS (SELECT DISTINCT col, v FROM cat WHERE v IS NOT NULL)
SELECT n.doctor_id, n.feature, CASE WHEN n.x IS NULL OR s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE (n.x - s.m) / s.sd END AS value
FROM num n JOIN st s USING (feature)
UNION ALL
SELECT c.doctor_id, l.col || '_' || l.v, CASE WHEN c.v = l.v THEN 1.0 ELSE 0.0 END
FROM cat c JOIN levels l ON c.col = l.col
),
per AS (SELECT feature, y, COUNT(*) AS n, AVG(value) AS m, VAR_POP(value) AS v FROM fm JOIN lab USING (doctor_id) GROUP BY ALL),
tot AS (SELECT feature, SUM(n) AS total_n, SUM(n * m) / SUM(n) AS grand, COUNT(*) AS classes FROM per GROUP BY feature),
f AS (SELECT feature, SUM(per.n * pow(per.m - tot.grand, 2)) AS ssb, SUM(per.n * per.v) AS ssw,
             ANY_VALUE(total_n) AS total_n, ANY_VALUE(classes) AS classes
      FROM per JOIN tot USING (feature) GROUP BY feature),
scored AS (SELECT feature, CASE WHEN ssw > 0 AND classes > 1 AND total_n > classes
                                THEN (ssb / (classes - 1)) / (ssw / (total_n - classes)) END AS f_score FROM f)
SELECT feature, f_score, CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM scored ORDER BY f_score DESC NULLS LAST, feature LIMIT 15
