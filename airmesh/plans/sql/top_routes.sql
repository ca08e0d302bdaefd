WITH nm AS (SELECT id, min(name) AS name FROM airports WHERE name IS NOT NULL GROUP BY id),
p AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst, count(*) AS trips FROM routes
  WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL GROUP BY 1, 2
  ORDER BY trips DESC, src, dst LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY p.trips DESC, p.src, p.dst) AS INTEGER) AS position, p.src, p.dst,
       coalesce(s.name, 'Missing airport') AS src_name, coalesce(d.name, 'Missing airport') AS dst_name, p.trips
FROM p LEFT JOIN nm s ON p.src = s.id LEFT JOIN nm d ON p.dst = d.id
