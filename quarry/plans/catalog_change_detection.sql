-- Newest extract's titles against the previous run's open versions.
WITH d AS (SELECT DISTINCT "platform", "extract_no", "extracted_at", "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "duration_min", "duration_season", "rating", "categories", "description" FROM title_feed),
conf AS (SELECT platform, extract_no, show_id FROM d WHERE show_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1),
failed AS (SELECT DISTINCT platform, extract_no FROM conf),
loaded AS (SELECT DISTINCT platform, extract_no FROM d ANTI JOIN failed USING (platform, extract_no)),
ok AS (SELECT * FROM d SEMI JOIN loaded USING (platform, extract_no) WHERE show_id IS NOT NULL),
runs AS (SELECT extract_no AS run, MAX(extracted_at) AS as_of FROM title_feed GROUP BY extract_no),
state AS (SELECT r.run, r.as_of, l.platform, MAX(l.extract_no) AS src
          FROM runs r JOIN loaded l ON l.extract_no <= r.run GROUP BY r.run, r.as_of, l.platform),
snap AS (SELECT s.run, s.as_of, regexp_replace(md5(o.show_id), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS stage_layer_sk, o.platform AS ott_platform, o."type", o."title", o."director", o."cast", o."country",
                (SELECT CASE WHEN platform = 'bramblecast' THEN
      CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        try_strptime(printf('%04d-%02d-%02d',
          CASE WHEN TRY_CAST(split_part(date_added, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
            + TRY_CAST(split_part(date_added, '/', 3) AS INTEGER),
          TRY_CAST(split_part(date_added, '/', 2) AS INTEGER), TRY_CAST(split_part(date_added, '/', 1) AS INTEGER)), '%Y-%m-%d') END
    ELSE
      CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
        try_strptime(printf('%04d-%02d-%02d', TRY_CAST(split_part(date_added, '-', 1) AS INTEGER),
          TRY_CAST(split_part(date_added, '-', 2) AS INTEGER), TRY_CAST(split_part(date_added, '-', 3) AS INTEGER)), '%Y-%m-%d') END
    END FROM (SELECT o.platform AS platform, o.date_added AS date_added)) AS date_added,
                o.release_year, o.duration_min, o.duration_season AS num_seasons, o.rating, o.categories, o.description,
                o.show_id, o.extract_no
         FROM state s JOIN ok o ON o.platform = s.platform AND o.extract_no = s.src),
snap2 AS (SELECT * FROM snap WHERE run < (SELECT MAX(run) FROM runs)),
w AS (SELECT *, LAG(run) OVER k AS prev_run, LAG("type") OVER k AS p_type, LAG("title") OVER k AS p_title, LAG("director") OVER k AS p_director, LAG("cast") OVER k AS p_cast, LAG("country") OVER k AS p_country, LAG("date_added") OVER k AS p_date_added, LAG("release_year") OVER k AS p_release_year, LAG("duration_min") OVER k AS p_duration_min, LAG("num_seasons") OVER k AS p_num_seasons, LAG("rating") OVER k AS p_rating, LAG("categories") OVER k AS p_categories, LAG("description") OVER k AS p_description FROM snap2
      WINDOW k AS (PARTITION BY stage_layer_sk, ott_platform ORDER BY run)),
starts AS (SELECT * FROM w WHERE prev_run IS NULL OR NOT ("type" IS NOT DISTINCT FROM p_type AND "title" IS NOT DISTINCT FROM p_title AND "director" IS NOT DISTINCT FROM p_director AND "cast" IS NOT DISTINCT FROM p_cast AND "country" IS NOT DISTINCT FROM p_country AND "date_added" IS NOT DISTINCT FROM p_date_added AND "release_year" IS NOT DISTINCT FROM p_release_year AND "duration_min" IS NOT DISTINCT FROM p_duration_min AND "num_seasons" IS NOT DISTINCT FROM p_num_seasons AND "rating" IS NOT DISTINCT FROM p_rating AND "categories" IS NOT DISTINCT FROM p_categories AND "description" IS NOT DISTINCT FROM p_description)),
hist AS (SELECT CASE WHEN prev_run IS NULL THEN regexp_replace(md5(stage_layer_sk || '_' || ott_platform), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')
                     ELSE regexp_replace(md5(stage_layer_sk || '_' || ott_platform || '_' || strftime(as_of, '%Y-%m-%d %H:%M:%S')), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5')
                END AS fact_ott_sk, stage_layer_sk, ott_platform, "type", "title", "director", "cast", "country", "date_added", "release_year", "duration_min", "num_seasons", "rating", "categories", "description",
                as_of AS update_timestamp, as_of AS effective_from,
                COALESCE(LEAD(as_of) OVER k2, TIMESTAMP '9999-12-31 00:00:00') AS effective_to
         FROM starts WINDOW k2 AS (PARTITION BY stage_layer_sk, ott_platform ORDER BY run)),
cur AS (SELECT * FROM hist WHERE effective_to = TIMESTAMP '9999-12-31 00:00:00'),
inc AS (SELECT * FROM snap WHERE run = (SELECT MAX(run) FROM runs)),
lab AS (SELECT i.stage_layer_sk, i.ott_platform, c.stage_layer_sk IS NOT NULL AS present,
               list_filter([CASE WHEN i."type" IS DISTINCT FROM c."type" THEN 'type' END, CASE WHEN i."title" IS DISTINCT FROM c."title" THEN 'title' END, CASE WHEN i."director" IS DISTINCT FROM c."director" THEN 'director' END, CASE WHEN i."cast" IS DISTINCT FROM c."cast" THEN 'cast' END, CASE WHEN i."country" IS DISTINCT FROM c."country" THEN 'country' END, CASE WHEN i."date_added" IS DISTINCT FROM c."date_added" THEN 'date_added' END, CASE WHEN i."release_year" IS DISTINCT FROM c."release_year" THEN 'release_year' END, CASE WHEN i."duration_min" IS DISTINCT FROM c."duration_min" THEN 'duration_min' END, CASE WHEN i."num_seasons" IS DISTINCT FROM c."num_seasons" THEN 'num_seasons' END, CASE WHEN i."rating" IS DISTINCT FROM c."rating" THEN 'rating' END, CASE WHEN i."categories" IS DISTINCT FROM c."categories" THEN 'categories' END, CASE WHEN i."description" IS DISTINCT FROM c."description" THEN 'description' END], lambda x: x IS NOT NULL) AS diffs
        FROM inc i LEFT JOIN cur c ON c.stage_layer_sk = i.stage_layer_sk AND c.ott_platform = i.ott_platform)
SELECT stage_layer_sk, ott_platform,
       CASE WHEN NOT present THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN present THEN diffs ELSE [] END AS changed_columns
FROM lab
