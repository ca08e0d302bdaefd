WITH cv AS (
  SELECT id, name, country, latitude, longitude FROM (
    SELECT id, name, country, latitude, longitude,
           row_number() OVER (PARTITION BY id ORDER BY name, country, latitude, longitude) AS rn
    FROM airports
    WHERE name IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)) AS t
  WHERE rn = 1),
we AS (
  SELECT src, dst, stops, km AS distance_km, CAST(round(km * 1000) AS BIGINT) AS distance_m FROM (
    SELECT r.src_airport_id AS src, r.dst_airport_id AS dst, r.stops,
           6371.0 * 2 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS km
    FROM (
      SELECT r.*, pow(sin((radians(b.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(s.longitude)) / 2), 2) AS a
      FROM routes r JOIN cv s ON r.src_airport_id = s.id JOIN cv b ON r.dst_airport_id = b.id
      WHERE r.stops IS NOT NULL) AS r) AS x),
t AS (
  SELECT x.id, cv.name, CAST(sum(x.distance_m) AS BIGINT) AS total_m FROM (
    SELECT src AS id, distance_m FROM we UNION ALL SELECT dst, distance_m FROM we) AS x
  JOIN cv ON x.id = cv.id GROUP BY 1, 2)
SELECT * FROM (SELECT 'max' AS kind, * FROM t ORDER BY total_m DESC, id LIMIT 1) AS a
UNION ALL SELECT * FROM (SELECT 'min' AS kind, * FROM t ORDER BY total_m ASC, id LIMIT 1) AS b
