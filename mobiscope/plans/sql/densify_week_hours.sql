-- Valid events with their slot, plus a null-keyed row for every unused slot.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), slots AS (
  SELECT d || '-' || lpad(CAST(h AS VARCHAR), 2, '0') AS allweekhour
  FROM range(1, 8) t(d), range(0, 24) u(h)
)
SELECT s.allweekhour, v.clientid, v.antennaid
FROM valid v RIGHT JOIN slots s ON v.weekhour = s.allweekhour
