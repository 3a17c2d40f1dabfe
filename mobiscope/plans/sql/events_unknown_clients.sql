-- Client ids of valid events that the client feed never lists.
WITH valid AS (
  SELECT *, try_strptime(date, '%d/%m/%Y-%H:%M:%S.%g') AS ts,
         isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS dow,
         CAST(substr(date, 12, 2) AS INTEGER) AS hr,
         CAST(isodow(try_strptime(substr(date, 1, 10), '%d/%m/%Y')) AS VARCHAR) || '-' || substr(date, 12, 2) AS weekhour
  FROM event_feed
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
    AND try_strptime(substr(date, 1, 10), '%d/%m/%Y') IS NOT NULL
)
SELECT clientid, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT antennaid) AS BIGINT) AS antennas
FROM valid
WHERE clientid IS NOT NULL
  AND clientid NOT IN (SELECT clientid FROM client_feed WHERE clientid IS NOT NULL
                         AND NOT coalesce(clientid = 'ClientId' AND age = 'Age' AND gender = 'Gender'
                                          AND nationality = 'Nationality' AND civilstatus = 'CivilStatus'
                                          AND socioeconomiclevel = 'SocioeconomicLevel', false))
GROUP BY ALL
