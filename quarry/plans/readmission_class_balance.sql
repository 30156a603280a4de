-- Share of encounters whose readmitted value is anything but exactly 'No'.
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END) AS BIGINT) AS readmitted,
       100.0 * SUM(CASE WHEN readmitted IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END) / COUNT(*) AS readmitted_pct
FROM encounters
