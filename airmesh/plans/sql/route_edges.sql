SELECT src_airport_id AS src, dst_airport_id AS dst, stops FROM routes
WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL AND stops IS NOT NULL
