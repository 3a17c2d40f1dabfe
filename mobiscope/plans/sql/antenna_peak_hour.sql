-- Busiest slot of every antenna (ties to the smallest label) and its share.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), c AS (
  SELECT antennaid, weekhour, count(*) AS n FROM valid WHERE antennaid IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY antennaid) AS total,
         row_number() OVER (PARTITION BY antennaid ORDER BY n DESC, weekhour) AS rk
  FROM c
)
SELECT antennaid, CAST(total AS BIGINT) AS total, weekhour AS peak_weekhour, CAST(n AS BIGINT) AS peak_events, n / total AS peak_share
FROM r WHERE rk = 1
