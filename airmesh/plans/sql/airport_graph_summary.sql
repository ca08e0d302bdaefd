WITH ep AS (
  SELECT src_airport_id AS id FROM routes WHERE src_airport_id IS NOT NULL
  UNION SELECT dst_airport_id FROM routes WHERE dst_airport_id IS NOT NULL),
served AS (SELECT DISTINCT id FROM airports WHERE name IS NOT NULL AND id IN (SELECT id FROM ep)),
e AS (SELECT src_airport_id AS src, dst_airport_id AS dst FROM routes
      WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT id FROM served UNION SELECT src FROM e UNION SELECT dst FROM e) AS v) AS n_vertices,
       (SELECT count(*) FROM e) AS n_edges, (SELECT count(*) FROM ep) AS n_endpoints
