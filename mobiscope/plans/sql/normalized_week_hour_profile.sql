-- Each pair's per-slot events as shares of the pair's week.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), c AS (
  SELECT clientid, antennaid, weekhour, count(*) AS events
  FROM valid WHERE clientid IS NOT NULL AND antennaid IS NOT NULL GROUP BY ALL
)
SELECT clientid, antennaid, weekhour, events / sum(events) OVER (PARTITION BY clientid, antennaid) AS share FROM c
