-- Each platform's raw date texts, parsed by its declared layout.
WITH p AS (SELECT platform, date_added, CAST(COUNT(*) AS BIGINT) AS rows FROM title_feed
           WHERE date_added IS NOT NULL GROUP BY ALL)
SELECT platform, date_added, CASE WHEN platform = 'bramblecast' THEN
      CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        try_strptime(printf('%04d-%02d-%02d',
          CASE WHEN TRY_CAST(split_part(date_added, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
            + TRY_CAST(split_part(date_added, '/', 3) AS INTEGER),
          TRY_CAST(split_part(date_added, '/', 2) AS INTEGER), TRY_CAST(split_part(date_added, '/', 1) AS INTEGER)), '%Y-%m-%d') END
    ELSE
      CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
        try_strptime(printf('%04d-%02d-%02d', TRY_CAST(split_part(date_added, '-', 1) AS INTEGER),
          TRY_CAST(split_part(date_added, '-', 2) AS INTEGER), TRY_CAST(split_part(date_added, '-', 3) AS INTEGER)), '%Y-%m-%d') END
    END AS parsed, (CASE WHEN platform = 'bramblecast' THEN
      CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        try_strptime(printf('%04d-%02d-%02d',
          CASE WHEN TRY_CAST(split_part(date_added, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
            + TRY_CAST(split_part(date_added, '/', 3) AS INTEGER),
          TRY_CAST(split_part(date_added, '/', 2) AS INTEGER), TRY_CAST(split_part(date_added, '/', 1) AS INTEGER)), '%Y-%m-%d') END
    ELSE
      CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
        try_strptime(printf('%04d-%02d-%02d', TRY_CAST(split_part(date_added, '-', 1) AS INTEGER),
          TRY_CAST(split_part(date_added, '-', 2) AS INTEGER), TRY_CAST(split_part(date_added, '-', 3) AS INTEGER)), '%Y-%m-%d') END
    END) IS NOT NULL AS ok, rows FROM p
