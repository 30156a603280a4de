-- Quarantined feed rows: null business keys and keys with conflicting rows.
WITH d AS (SELECT DISTINCT "platform", "extract_no", "extracted_at", "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "duration_min", "duration_season", "rating", "categories", "description" FROM title_feed),
conf AS (SELECT platform, extract_no, show_id FROM d WHERE show_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
SELECT *, 'null_key' AS reason FROM d WHERE show_id IS NULL
UNION ALL
SELECT d.*, 'duplicate_key' FROM d SEMI JOIN conf USING (platform, extract_no, show_id)
