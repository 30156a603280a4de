-- What each (platform, extract) batch read, dropped, rejected, and whether it loaded.
WITH d AS (SELECT "platform", "extract_no", "extracted_at", "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "duration_min", "duration_season", "rating", "categories", "description", COUNT(*) AS copies FROM title_feed GROUP BY ALL),
conf AS (SELECT platform, extract_no, show_id FROM d WHERE show_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
SELECT platform, extract_no, CAST(SUM(copies) AS BIGINT) AS rows_read, CAST(SUM(copies - 1) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) FILTER (WHERE show_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST((SELECT COUNT(*) FROM conf c WHERE c.platform = d.platform AND c.extract_no = d.extract_no) AS BIGINT) AS conflicting_keys,
       CASE WHEN (SELECT COUNT(*) FROM conf c WHERE c.platform = d.platform AND c.extract_no = d.extract_no) > 0
            THEN 'failed' ELSE 'loaded' END AS status,
       CAST(CASE WHEN (SELECT COUNT(*) FROM conf c WHERE c.platform = d.platform AND c.extract_no = d.extract_no) > 0 THEN 0
            ELSE COUNT(*) FILTER (WHERE show_id IS NOT NULL) END AS BIGINT) AS rows_loaded
FROM d GROUP BY platform, extract_no
