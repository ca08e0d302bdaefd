WITH va AS (
  SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY name, country) AS rn
                        FROM airports WHERE name IS NOT NULL AND country IS NOT NULL) AS t WHERE rn = 1),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline_id, src_airport_id, dst_airport_id
                                              ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM route_changes
                 WHERE airline_id IS NOT NULL AND src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL) AS t WHERE rn = 1),
old AS (SELECT DISTINCT src_airport_id AS src, dst_airport_id AS dst FROM routes
        WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL),
new AS (SELECT src_airport_id AS src, dst_airport_id AS dst FROM routes r
        WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM d WHERE d.airline_id = r.airline_id AND d.src_airport_id = r.src_airport_id
                                            AND d.dst_airport_id = r.dst_airport_id)
        UNION SELECT src_airport_id, dst_airport_id FROM d WHERE op <> 'drop'),
c AS (SELECT *, 'opened' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old) AS o
      UNION ALL SELECT *, 'closed' FROM (SELECT * FROM old EXCEPT SELECT * FROM new) AS o)
SELECT c.src, c.dst, s.name AS src_name, t.name AS dst_name, c.change
FROM c JOIN va s ON c.src = s.id JOIN va t ON c.dst = t.id WHERE c.src <> c.dst
