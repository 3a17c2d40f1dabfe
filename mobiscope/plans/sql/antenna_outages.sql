-- Runs of clock hours without an event at an antenna whose usual load sums to at least 5 events.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), active AS (
  SELECT antennaid, date_trunc('hour', ts) AS h, count(*) AS n FROM valid WHERE antennaid IS NOT NULL GROUP BY ALL
), span AS (
  SELECT antennaid, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM active GROUP BY antennaid
), grid AS (
  SELECT s.antennaid, s.h, a.n, sum(coalesce(a.n, 0)) OVER w / count(*) OVER w AS usual
  FROM span s LEFT JOIN active a ON a.antennaid = s.antennaid AND a.h = s.h
  WINDOW w AS (PARTITION BY s.antennaid, isodow(s.h), hour(s.h))
), runs AS (
  SELECT *, count(n) OVER (PARTITION BY antennaid ORDER BY h) AS run FROM grid
)
SELECT antennaid, min(h) AS start_time, max(h) + INTERVAL 1 HOUR AS end_time, count(*) AS hours, sum(usual) AS expected
FROM runs WHERE n IS NULL GROUP BY antennaid, run HAVING round(sum(usual), 6) >= 5
