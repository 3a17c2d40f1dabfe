-- City lines whose boundary or population cannot be read.
WITH lines AS (SELECT * FROM city_feed WHERE NOT coalesce(cityname = 'CityName' AND population = 'Population' AND x1 = 'X1' AND x2 = 'X2' AND x3 = 'X3' AND x4 = 'X4' AND x5 = 'X5', false)),
t AS (
  SELECT src_file, line_no, cityname, population,
         (CASE WHEN regexp_full_match(split_part(x1, ',', 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(split_part(x1, ',', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN strpos(x1, ',') > 0 THEN CASE WHEN regexp_full_match(substr(x1, strpos(x1, ',') + 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(substr(x1, strpos(x1, ',') + 1)) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(x2, ',', 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(split_part(x2, ',', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN strpos(x2, ',') > 0 THEN CASE WHEN regexp_full_match(substr(x2, strpos(x2, ',') + 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(substr(x2, strpos(x2, ',') + 1)) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(x3, ',', 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(split_part(x3, ',', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN strpos(x3, ',') > 0 THEN CASE WHEN regexp_full_match(substr(x3, strpos(x3, ',') + 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(substr(x3, strpos(x3, ',') + 1)) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(x4, ',', 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(split_part(x4, ',', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN strpos(x4, ',') > 0 THEN CASE WHEN regexp_full_match(substr(x4, strpos(x4, ',') + 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(substr(x4, strpos(x4, ',') + 1)) AS DOUBLE) END END) IS NOT NULL AND (CASE WHEN regexp_full_match(split_part(x5, ',', 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(split_part(x5, ',', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN strpos(x5, ',') > 0 THEN CASE WHEN regexp_full_match(substr(x5, strpos(x5, ',') + 1), '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*') THEN CAST(trim(substr(x5, strpos(x5, ',') + 1)) AS DOUBLE) END END) IS NOT NULL AS readable
  FROM lines
)
SELECT src_file, line_no, cityname, population,
       CASE WHEN NOT coalesce(readable, false) THEN 'geometry' ELSE 'population' END AS reason
FROM t
WHERE NOT coalesce(readable, false) OR NOT coalesce(regexp_full_match(population, '[0-9]+'), false)
