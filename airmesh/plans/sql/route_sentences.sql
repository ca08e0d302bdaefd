WITH nm AS (SELECT id, min(name) AS name FROM airports WHERE name IS NOT NULL GROUP BY id)
SELECT r.src_airport_id AS src, r.dst_airport_id AS dst, count(*) AS trips,
       'There were ' || count(*) || ' trips from ' || coalesce(s.name, 'Missing airport') || ' to '
       || coalesce(d.name, 'Missing airport') || '.' AS sentence
FROM routes r LEFT JOIN nm s ON r.src_airport_id = s.id LEFT JOIN nm d ON r.dst_airport_id = d.id
WHERE r.src_airport_id IS NOT NULL AND r.dst_airport_id IS NOT NULL
GROUP BY r.src_airport_id, r.dst_airport_id, s.name, d.name
