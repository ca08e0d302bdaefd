WITH codes AS (
    SELECT code, min(id) AS id FROM (SELECT id, unnest([iata, icao]) AS code FROM airports)
    WHERE code IS NOT NULL AND code NOT IN ('', '\N') GROUP BY code HAVING count(DISTINCT id) = 1),
ends AS (
    SELECT r.*, s.id IS NOT NULL AS src_known, d.id IS NOT NULL AS dst_known, sc.id AS src_found, dc.id AS dst_found
    FROM routes r
    LEFT JOIN (SELECT DISTINCT id FROM airports) s ON s.id = r.src_airport_id
    LEFT JOIN (SELECT DISTINCT id FROM airports) d ON d.id = r.dst_airport_id
    LEFT JOIN codes sc ON sc.code = r.src_airport LEFT JOIN codes dc ON dc.code = r.dst_airport)
SELECT airline, airline_id, src_airport,
       CASE WHEN src_known THEN src_airport_id ELSE coalesce(src_found, src_airport_id) END AS src_airport_id, dst_airport,
       CASE WHEN dst_known THEN dst_airport_id ELSE coalesce(dst_found, dst_airport_id) END AS dst_airport_id,
       codeshare, stops, equipment,
       CASE WHEN (src_known OR src_found IS NOT NULL) AND (dst_known OR dst_found IS NOT NULL) THEN 'recovered' ELSE 'unresolved' END AS status
FROM ends WHERE NOT (src_known AND dst_known)
