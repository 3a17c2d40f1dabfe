-- Refused event lines with the reason their time was refused.
WITH lines AS (
  SELECT * FROM event_feed
  WHERE NOT coalesce(clientid = 'ClientId' AND date = 'Date' AND antennaid = 'AntennaId', false)
)
SELECT src_file, line_no, clientid, date, antennaid,
       CASE WHEN date IS NULL THEN 'missing'
            WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN 'calendar'
            ELSE 'format' END AS reason
FROM lines
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                   AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL, false)
