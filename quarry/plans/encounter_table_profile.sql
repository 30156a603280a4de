-- Per column of the raw export: Spark type name, non-null and null counts.
WITH counts AS (
  UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM encounters) ON COLUMNS(*) INTO NAME column_name VALUE non_null
), types AS (
  SELECT column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
              ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'encounters'
), total AS (SELECT COUNT(*) AS total_rows FROM encounters)
SELECT c.column_name, t.data_type, CAST(c.non_null AS BIGINT) AS non_null,
       CAST(total.total_rows - c.non_null AS BIGINT) AS nulls, CAST(total.total_rows AS BIGINT) AS total_rows
FROM counts c JOIN types t USING (column_name) CROSS JOIN total
