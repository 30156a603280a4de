-- Exact distinct non-null values of every column.
SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values
FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM encounters) ON COLUMNS(*)
      INTO NAME column_name VALUE distinct_values)
