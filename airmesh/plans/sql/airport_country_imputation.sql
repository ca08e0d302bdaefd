WITH lab AS (
  SELECT id, country, latitude, longitude FROM airports WHERE country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
tgt AS (
  SELECT DISTINCT id, latitude, longitude FROM airports WHERE country IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT id, latitude, longitude, country, neighbor_id,
         CAST(round(6371.0 * 2 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) * 1000) AS BIGINT) AS distance_m
  FROM (
    SELECT t.id, t.latitude, t.longitude, l.country, l.id AS neighbor_id,
           pow(sin((radians(l.latitude) - radians(t.latitude)) / 2), 2)
             + cos(radians(t.latitude)) * cos(radians(l.latitude))
               * pow(sin((radians(l.longitude) - radians(t.longitude)) / 2), 2) AS a
    FROM tgt t JOIN lab l ON l.id <> t.id) AS x)
SELECT id, latitude, longitude, country, neighbor_id, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY id, latitude, longitude ORDER BY distance_m, neighbor_id, country) AS rn
  FROM pairs) AS r
WHERE rn = 1
