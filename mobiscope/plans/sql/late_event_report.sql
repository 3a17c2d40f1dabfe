-- Per event file: valid lines, lines over an hour older than the previous file's landing, oldest event.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
), f AS (
  SELECT file_name, landed_at,
         max(landed_at) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_landed
  FROM landed_files WHERE feed = 'events'
)
SELECT f.file_name, f.landed_at, CAST(count(*) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE f.prev_landed IS NOT NULL AND v.ts < f.prev_landed - INTERVAL 1 HOUR) AS BIGINT) AS late_lines,
       min(v.ts) AS oldest_event
FROM valid v JOIN f ON v.src_file = f.file_name
GROUP BY ALL
