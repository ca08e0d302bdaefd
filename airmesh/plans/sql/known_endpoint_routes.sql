SELECT * FROM routes WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL
