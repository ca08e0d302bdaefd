WITH cv AS (
  SELECT id, name, country, latitude, longitude FROM (
    SELECT id, name, country, latitude, longitude,
           row_number() OVER (PARTITION BY id ORDER BY name, country, latitude, longitude) AS rn
    FROM airports
    WHERE name IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)) AS t
  WHERE rn = 1),
la AS (
  SELECT airline_id, min(name) AS name FROM airlines
  WHERE airline_id IS NOT NULL AND name IS NOT NULL GROUP BY airline_id),
wa AS (
  SELECT airline_id, km AS distance_km, CAST(round(km * 1000) AS BIGINT) AS distance_m FROM (
    SELECT r.airline_id,
           6371.0 * 2 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS km
    FROM (
      SELECT r.*, pow(sin((radians(b.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(s.longitude)) / 2), 2) AS a
      FROM routes r JOIN cv s ON r.src_airport_id = s.id JOIN cv b ON r.dst_airport_id = b.id
      WHERE r.airline_id IS NOT NULL) AS r) AS x),
c AS (
  SELECT wa.airline_id, la.name, CAST(sum(distance_m) AS BIGINT) AS total_m
  FROM wa JOIN la ON wa.airline_id = la.airline_id GROUP BY 1, 2)
SELECT * FROM (SELECT 'max' AS kind, * FROM c ORDER BY total_m DESC, airline_id LIMIT 1) AS a
UNION ALL SELECT * FROM (SELECT 'min' AS kind, * FROM c ORDER BY total_m ASC, airline_id LIMIT 1) AS b
