-- Typed client lines, distinct over all six typed fields.
SELECT DISTINCT clientid, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age) AS INTEGER) END AS age, gender, nationality, civilstatus, socioeconomiclevel
FROM client_feed WHERE NOT coalesce(clientid = 'ClientId' AND age = 'Age' AND gender = 'Gender' AND nationality = 'Nationality' AND civilstatus = 'CivilStatus' AND socioeconomiclevel = 'SocioeconomicLevel', false)
