-- Gaussian kernel density per readmission class on a 101-point grid.
WITH m AS (SELECT 'num_medications' AS column_name, CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS label,
                  CAST(num_medications AS DOUBLE) AS v FROM encounters WHERE num_medications IS NOT NULL
           UNION ALL
           SELECT 'time_in_hospital', CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END,
                  CAST(time_in_hospital AS DOUBLE) FROM encounters WHERE time_in_hospital IS NOT NULL),
g AS (SELECT column_name, label, COUNT(*) AS n, STDDEV_SAMP(v) AS s FROM m GROUP BY ALL),
r AS (SELECT column_name, MIN(v) AS lo, MAX(v) AS hi FROM m GROUP BY ALL),
grid AS (SELECT column_name, i AS grid_index, lo + i * ((hi - lo) / 100.0) AS x FROM r, range(0, 101) t(i)),
k AS (SELECT g.column_name, g.label, grid.grid_index, grid.x, g.n, g.s * pow(g.n, -0.2) AS h
      FROM g JOIN grid USING (column_name)),
sums AS (SELECT k.column_name, k.label, k.grid_index, SUM(exp(-pow(k.x - m.v, 2) / (2 * k.h * k.h))) AS ksum
         FROM k JOIN m ON m.column_name = k.column_name AND m.label = k.label WHERE k.h > 0 GROUP BY ALL)
SELECT k.column_name, k.label, CAST(k.grid_index AS INTEGER) AS grid_index, k.x,
       CASE WHEN k.h > 0 THEN s.ksum / (k.n * k.h * sqrt(2 * pi())) END AS density
FROM k LEFT JOIN sums s USING (column_name, label, grid_index)
