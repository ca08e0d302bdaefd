WITH valid AS (
    SELECT id FROM airports WHERE name IS NOT NULL AND country IS NOT NULL
    UNION SELECT id FROM feeder_airports WHERE name IS NOT NULL AND country IS NOT NULL),
ends AS (
    SELECT src_airport_id AS a, dst_airport_id AS b FROM routes WHERE stops IS NOT NULL
    UNION SELECT src_airport_id, dst_airport_id FROM feeder_routes WHERE stops IS NOT NULL),
pairs AS (
    SELECT DISTINCT least(a, b) AS lo, greatest(a, b) AS hi FROM ends
    WHERE a <> b AND a IN (SELECT id FROM valid) AND b IN (SELECT id FROM valid)),
near AS (SELECT id, count(*) AS n FROM (SELECT lo AS id FROM pairs UNION ALL SELECT hi FROM pairs) GROUP BY id),
corners AS (
    SELECT p.lo AS a, p.hi AS b, q.hi AS c
    FROM pairs p JOIN pairs q ON p.hi = q.lo JOIN pairs r ON r.lo = p.lo AND r.hi = q.hi),
found AS (SELECT id, count(*) AS n FROM (SELECT unnest([a, b, c]) AS id FROM corners) GROUP BY id)
SELECT v.id, coalesce(near.n, 0) AS n_neighbours, coalesce(found.n, 0) AS n_triangles,
       CASE WHEN near.n > 1 THEN coalesce(found.n, 0) / (near.n * (near.n - 1) / 2) END AS meshed_share
FROM valid v LEFT JOIN near USING (id) LEFT JOIN found USING (id)
