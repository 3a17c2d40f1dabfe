-- Subscribers by the size of the group that shares their home and work antenna.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), home_c AS (
  SELECT clientid, antennaid, count(*) AS n FROM valid
  WHERE clientid IS NOT NULL AND antennaid IS NOT NULL AND (dow >= 6 OR hr >= 20 OR hr <= 7)
  GROUP BY ALL
), home AS (
  SELECT clientid, antennaid FROM home_c
  QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY n DESC, antennaid) = 1
), work_c AS (
  SELECT clientid, antennaid, count(*) AS n FROM valid
  WHERE clientid IS NOT NULL AND antennaid IS NOT NULL AND (dow <= 5 AND hr >= 9 AND hr <= 17)
  GROUP BY ALL
), work AS (
  SELECT clientid, antennaid FROM work_c
  QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY n DESC, antennaid) = 1
), pairs AS (
  SELECT coalesce(h.clientid, w.clientid) AS clientid, h.antennaid AS home, w.antennaid AS work
  FROM home h FULL JOIN work w ON h.clientid = w.clientid
), sized AS (
  SELECT clientid, count(*) OVER (PARTITION BY home, work) AS group_size FROM pairs
)
SELECT group_size, count(*) AS clients, count(*) / (SELECT count(*) FROM pairs) AS share FROM sized GROUP BY group_size
