WITH d AS (
  SELECT id, count(*) AS n FROM airports
  GROUP BY id, name, city, country, iata, icao, latitude, longitude, altitude, timezone, dst, tz, ztype, source),
c AS (
  SELECT count(*) FILTER (WHERE name IS NULL) AS null_name,
         count(*) FILTER (WHERE country IS NULL) AS null_country,
         count(*) FILTER (WHERE name <> trim(name)) AS padded_name,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude))
           AS missing_coordinates,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
                            AND NOT isnan(longitude)
                            AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180))
           AS coordinates_out_of_range
  FROM airports)
SELECT 'null_name' AS "check", null_name AS n FROM c
UNION ALL SELECT 'null_country', null_country FROM c
UNION ALL SELECT 'padded_name', padded_name FROM c
UNION ALL SELECT 'missing_coordinates', missing_coordinates FROM c
UNION ALL SELECT 'coordinates_out_of_range', coordinates_out_of_range FROM c
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) FROM d
UNION ALL SELECT 'conflicting_id', count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) >= 2) AS x
