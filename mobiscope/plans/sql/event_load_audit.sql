-- Lines read (non-header), kept (valid time) and rejected.
WITH lines AS (
  SELECT * FROM event_feed
  WHERE NOT coalesce(clientid = 'ClientId' AND date = 'Date' AND antennaid = 'AntennaId', false)
), flagged AS (
  SELECT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                  AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL, false) AS ok
  FROM lines
)
SELECT count(*)::BIGINT AS lines_read,
       count(*) FILTER (WHERE ok)::BIGINT AS lines_kept,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS lines_rejected
FROM flagged
