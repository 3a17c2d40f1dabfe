-- Read, kept and rejected lines of every landed event file.
WITH lines AS (
  SELECT src_file,
         coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                  AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL, false) AS ok
  FROM event_feed
  WHERE NOT coalesce(clientid = 'ClientId' AND date = 'Date' AND antennaid = 'AntennaId', false)
)
SELECT f.file_name, f.landed_at, f.zone,
       CAST(count(l.src_file) AS BIGINT) AS lines_read,
       CAST(count(l.src_file) FILTER (WHERE l.ok) AS BIGINT) AS lines_kept,
       CAST(count(l.src_file) FILTER (WHERE NOT l.ok) AS BIGINT) AS lines_rejected
FROM landed_files f LEFT JOIN lines l ON l.src_file = f.file_name
WHERE f.feed = 'events'
GROUP BY ALL
