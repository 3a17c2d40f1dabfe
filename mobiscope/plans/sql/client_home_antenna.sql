-- Antenna most used at night and on weekends, per client.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), c AS (
  SELECT clientid, antennaid, count(*) AS n FROM valid
  WHERE clientid IS NOT NULL AND antennaid IS NOT NULL AND (dow >= 6 OR hr >= 20 OR hr <= 7)
  GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY clientid) AS total,
         row_number() OVER (PARTITION BY clientid ORDER BY n DESC, antennaid) AS rk
  FROM c
)
SELECT clientid, antennaid AS home_antenna, CAST(n AS BIGINT) AS home_events, n / total AS home_share FROM r WHERE rk = 1
