-- One row per valid event line with its text calendar fields.
WITH valid AS (
  SELECT * FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
)
SELECT clientid,
       substr(date, 1, 10) AS date,
       antennaid,
       substr(date, 12, 12) AS time,
       substr(date, 1, 2) AS day,
       substr(date, 4, 2) AS month,
       substr(date, 7, 4) AS year,
       CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) AS dayofweek,
       substr(date, 12, 2) AS hour,
       substr(date, 15, 2) AS minute,
       CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
FROM valid
