-- Attributes of every client's newest line.
WITH l AS (
  SELECT c.*, f.landed_at FROM client_feed c LEFT JOIN landed_files f ON c.src_file = f.file_name
  WHERE c.clientid IS NOT NULL AND NOT coalesce(clientid = 'ClientId' AND age = 'Age' AND gender = 'Gender' AND nationality = 'Nationality' AND civilstatus = 'CivilStatus' AND socioeconomiclevel = 'SocioeconomicLevel', false)
)
SELECT clientid, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age) AS INTEGER) END AS age, gender, nationality, civilstatus, socioeconomiclevel
FROM l
QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
