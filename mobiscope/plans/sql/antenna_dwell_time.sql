-- Minutes of all stays, divided at full clock hours, per antenna and hour of the week.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), o AS (
  SELECT clientid, antennaid, ts,
         lag(antennaid) OVER w AS prev_a, lag(ts) OVER w AS prev_ts
  FROM valid WHERE clientid IS NOT NULL AND antennaid IS NOT NULL
  WINDOW w AS (PARTITION BY clientid ORDER BY ts, antennaid)
), f AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR prev_a <> antennaid OR ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM o
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY clientid ORDER BY ts, antennaid, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
  FROM f
), stays AS (
  SELECT min(antennaid) AS antennaid, min(ts) AS start_time, max(ts) AS end_time FROM s GROUP BY clientid, stay
), parts AS (
  SELECT antennaid, h AS hour_start, greatest(start_time, h) AS a, least(end_time, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS h FROM stays)
)
SELECT antennaid, isodow(hour_start) || '-' || strftime(hour_start, '%H') AS weekhour, sum(epoch_ms(b) - epoch_ms(a)) / 60000.0::DOUBLE AS minutes
FROM parts WHERE b > a GROUP BY ALL
