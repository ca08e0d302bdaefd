SELECT src_airport_id AS src, dst_airport_id AS dst, count(*) AS trips FROM routes
WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL GROUP BY 1, 2
