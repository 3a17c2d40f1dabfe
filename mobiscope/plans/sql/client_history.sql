-- Validity-dated versions of client attributes.
WITH l AS (
  SELECT c.clientid, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age) AS INTEGER) END AS age, c.gender, c.nationality, c.civilstatus, c.socioeconomiclevel,
         f.landed_at, c.src_file, c.line_no
  FROM client_feed c LEFT JOIN landed_files f ON c.src_file = f.file_name
  WHERE c.clientid IS NOT NULL AND NOT coalesce(clientid = 'ClientId' AND age = 'Age' AND gender = 'Gender' AND nationality = 'Nationality' AND civilstatus = 'CivilStatus' AND socioeconomiclevel = 'SocioeconomicLevel', false)
), m AS (
  SELECT *, lag(struct_pack(age, gender, nationality, civilstatus, socioeconomiclevel))
              OVER (PARTITION BY clientid ORDER BY landed_at, src_file, line_no) AS prev
  FROM l
), s AS (
  SELECT * FROM m
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(age, gender, nationality, civilstatus, socioeconomiclevel)
)
SELECT clientid, age, gender, nationality, civilstatus, socioeconomiclevel, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY clientid ORDER BY landed_at, src_file, line_no) AS valid_to
FROM s
