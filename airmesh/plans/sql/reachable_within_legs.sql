WITH va AS (
  SELECT id, name, country FROM (
    SELECT id, name, country,
           row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t
  WHERE rn = 1),
ve AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst, stops, airline_id FROM routes
  WHERE stops IS NOT NULL
    AND src_airport_id IN (SELECT id FROM va) AND dst_airport_id IN (SELECT id FROM va)),
s AS (SELECT min(id) AS id FROM va WHERE name = 'Churchill Airport'),
p AS (SELECT DISTINCT src, dst FROM ve WHERE src <> dst),
one AS (SELECT p.dst AS id FROM p JOIN s ON p.src = s.id),
two AS (SELECT p.dst AS id FROM p JOIN one ON p.src = one.id)
SELECT id, CAST(min(legs) AS INTEGER) AS legs FROM (
  SELECT id, 1 AS legs FROM one UNION ALL SELECT id, 2 FROM two) AS x
WHERE id <> (SELECT id FROM s) GROUP BY id
