-- Client lines with no id or an age that is not an integer.
SELECT src_file, line_no, clientid, age,
       CASE WHEN clientid IS NULL THEN 'clientid' ELSE 'age' END AS reason
FROM client_feed
WHERE NOT coalesce(clientid = 'ClientId' AND age = 'Age' AND gender = 'Gender' AND nationality = 'Nationality' AND civilstatus = 'CivilStatus' AND socioeconomiclevel = 'SocioeconomicLevel', false)
  AND (clientid IS NULL OR (age IS NOT NULL AND NOT regexp_full_match(age, '\s*[+-]?[0-9]+\s*')))
