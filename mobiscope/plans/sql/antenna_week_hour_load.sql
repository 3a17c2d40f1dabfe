-- Valid events per antenna and slot, with the number of distinct dates.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
)
SELECT antennaid, weekhour, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT substr(date, 1, 10)) AS BIGINT) AS weeks_active
FROM valid WHERE antennaid IS NOT NULL GROUP BY ALL
