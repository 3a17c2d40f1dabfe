-- Moves between antennas: consecutive events of a client at different antennas.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), o AS (
  SELECT clientid, antennaid, lag(antennaid) OVER (PARTITION BY clientid ORDER BY ts, antennaid) AS prev
  FROM valid WHERE clientid IS NOT NULL AND antennaid IS NOT NULL
)
SELECT prev AS from_antenna, antennaid AS to_antenna, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT clientid) AS BIGINT) AS clients
FROM o WHERE prev IS NOT NULL AND prev <> antennaid GROUP BY ALL
