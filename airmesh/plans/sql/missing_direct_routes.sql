WITH valid AS (
    SELECT id, min(struct_pack(name := name, country := country)).name AS name
    FROM airports WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY id),
legs AS (
    SELECT src_airport_id AS src, dst_airport_id AS dst, count(*) AS m FROM routes
    WHERE stops IS NOT NULL AND src_airport_id <> dst_airport_id
      AND src_airport_id IN (SELECT id FROM valid) AND dst_airport_id IN (SELECT id FROM valid)
    GROUP BY ALL),
options AS (
    SELECT a.src, b.dst, count(*) AS n_vias, sum(a.m * b.m)::BIGINT AS n_options
    FROM legs a JOIN legs b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
best AS (
    SELECT o.* FROM options o ANTI JOIN legs l ON l.src = o.src AND l.dst = o.dst
    ORDER BY n_options DESC, src, dst LIMIT 10)
SELECT row_number() OVER (ORDER BY n_options DESC, src, dst) AS position, src, dst, s.name AS src_name, d.name AS dst_name, n_vias, n_options
FROM best JOIN valid s ON s.id = src JOIN valid d ON d.id = dst
