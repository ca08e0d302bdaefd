WITH ids AS (SELECT DISTINCT id FROM airports),
d AS (SELECT count(*) AS n FROM routes
      GROUP BY airline, airline_id, src_airport, src_airport_id, dst_airport, dst_airport_id, codeshare, stops, equipment)
SELECT 'null_airline_id' AS "check", count(*) FILTER (WHERE airline_id IS NULL) AS n FROM routes
UNION ALL SELECT 'null_src', count(*) FILTER (WHERE src_airport_id IS NULL) FROM routes
UNION ALL SELECT 'null_dst', count(*) FILTER (WHERE dst_airport_id IS NULL) FROM routes
UNION ALL SELECT 'null_stops', count(*) FILTER (WHERE stops IS NULL) FROM routes
UNION ALL SELECT 'self_loop', count(*) FILTER (WHERE src_airport_id = dst_airport_id) FROM routes
UNION ALL SELECT 'unknown_airport', count(*) FILTER (WHERE
    (src_airport_id IS NOT NULL AND src_airport_id NOT IN (SELECT id FROM ids))
    OR (dst_airport_id IS NOT NULL AND dst_airport_id NOT IN (SELECT id FROM ids))) FROM routes
UNION ALL SELECT 'repeated_row', CAST(sum(n) - count(*) AS BIGINT) FROM d
