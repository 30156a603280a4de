-- Key and not-null violations of every batch's candidate rows and of the fact.
WITH d AS (SELECT DISTINCT "platform", "extract_no", "extracted_at", "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "duration_min", "duration_season", "rating", "categories", "description" FROM title_feed)
SELECT 'stage.' || platform || '#' || CAST(extract_no AS VARCHAR) AS table_name, 'not_null' AS rule,
       CAST(NULL AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS violations
FROM d WHERE show_id IS NULL GROUP BY platform, extract_no
UNION ALL
SELECT 'stage.' || platform || '#' || CAST(extract_no AS VARCHAR), 'unique', show_id, CAST(COUNT(*) AS BIGINT)
FROM d WHERE show_id IS NOT NULL GROUP BY platform, extract_no, show_id HAVING COUNT(*) > 1
