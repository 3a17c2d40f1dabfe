-- Antenna lines whose coordinates or intensity cannot be read.
WITH t AS (
  SELECT *, coalesce(regexp_full_match(x, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*')
                     AND regexp_full_match(y, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*'), false) AS coords_ok
  FROM antenna_feed
  WHERE NOT coalesce(antennaid = 'AntennaId' AND intensity = 'Intensity' AND x = 'X' AND y = 'Y', false)
)
SELECT src_file, line_no, antennaid, intensity, x, y,
       CASE WHEN NOT coords_ok THEN 'coordinates' ELSE 'intensity' END AS reason
FROM t
WHERE NOT coords_ok OR (intensity IS NOT NULL AND NOT regexp_full_match(intensity, '[+-]?[0-9]+'))
