-- Stage tables after every extract file has landed.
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
         FROM state s JOIN ok o ON o.platform = s.platform AND o.extract_no = s.src)
SELECT ott_platform AS platform, show_id, stage_layer_sk AS stage_sk, extract_no, title, date_added
FROM snap WHERE run = (SELECT MAX(run) FROM runs)
