SELECT 'airports' AS table_name, 'id' AS column_name, count(*) AS n_rows, count(*) - count("id") AS n_null, count(DISTINCT "id") AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'name' AS column_name, count(*) AS n_rows, count(*) - count(nullif("name", '\N')) AS n_null, count(DISTINCT nullif("name", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) - count(nullif("city", '\N')) AS n_null, count(DISTINCT nullif("city", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'country' AS column_name, count(*) AS n_rows, count(*) - count(nullif("country", '\N')) AS n_null, count(DISTINCT nullif("country", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'iata' AS column_name, count(*) AS n_rows, count(*) - count(nullif("iata", '\N')) AS n_null, count(DISTINCT nullif("iata", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'icao' AS column_name, count(*) AS n_rows, count(*) - count(nullif("icao", '\N')) AS n_null, count(DISTINCT nullif("icao", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'latitude' AS column_name, count(*) AS n_rows, count(*) - count("latitude") AS n_null, count(DISTINCT "latitude") AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'longitude' AS column_name, count(*) AS n_rows, count(*) - count("longitude") AS n_null, count(DISTINCT "longitude") AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'altitude' AS column_name, count(*) AS n_rows, count(*) - count("altitude") AS n_null, count(DISTINCT "altitude") AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'timezone' AS column_name, count(*) AS n_rows, count(*) - count("timezone") AS n_null, count(DISTINCT "timezone") AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'dst' AS column_name, count(*) AS n_rows, count(*) - count(nullif("dst", '\N')) AS n_null, count(DISTINCT nullif("dst", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'tz' AS column_name, count(*) AS n_rows, count(*) - count(nullif("tz", '\N')) AS n_null, count(DISTINCT nullif("tz", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'ztype' AS column_name, count(*) AS n_rows, count(*) - count(nullif("ztype", '\N')) AS n_null, count(DISTINCT nullif("ztype", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airports' AS table_name, 'source' AS column_name, count(*) AS n_rows, count(*) - count(nullif("source", '\N')) AS n_null, count(DISTINCT nullif("source", '\N')) AS n_distinct FROM airports
UNION ALL SELECT 'airlines' AS table_name, 'airline_id' AS column_name, count(*) AS n_rows, count(*) - count("airline_id") AS n_null, count(DISTINCT "airline_id") AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'name' AS column_name, count(*) AS n_rows, count(*) - count(nullif("name", '\N')) AS n_null, count(DISTINCT nullif("name", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'alias' AS column_name, count(*) AS n_rows, count(*) - count(nullif("alias", '\N')) AS n_null, count(DISTINCT nullif("alias", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'iata' AS column_name, count(*) AS n_rows, count(*) - count(nullif("iata", '\N')) AS n_null, count(DISTINCT nullif("iata", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'icao' AS column_name, count(*) AS n_rows, count(*) - count(nullif("icao", '\N')) AS n_null, count(DISTINCT nullif("icao", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'callsign' AS column_name, count(*) AS n_rows, count(*) - count(nullif("callsign", '\N')) AS n_null, count(DISTINCT nullif("callsign", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'country' AS column_name, count(*) AS n_rows, count(*) - count(nullif("country", '\N')) AS n_null, count(DISTINCT nullif("country", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'airlines' AS table_name, 'active' AS column_name, count(*) AS n_rows, count(*) - count(nullif("active", '\N')) AS n_null, count(DISTINCT nullif("active", '\N')) AS n_distinct FROM airlines
UNION ALL SELECT 'routes' AS table_name, 'airline' AS column_name, count(*) AS n_rows, count(*) - count(nullif("airline", '\N')) AS n_null, count(DISTINCT nullif("airline", '\N')) AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'airline_id' AS column_name, count(*) AS n_rows, count(*) - count("airline_id") AS n_null, count(DISTINCT "airline_id") AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'src_airport' AS column_name, count(*) AS n_rows, count(*) - count(nullif("src_airport", '\N')) AS n_null, count(DISTINCT nullif("src_airport", '\N')) AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'src_airport_id' AS column_name, count(*) AS n_rows, count(*) - count("src_airport_id") AS n_null, count(DISTINCT "src_airport_id") AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'dst_airport' AS column_name, count(*) AS n_rows, count(*) - count(nullif("dst_airport", '\N')) AS n_null, count(DISTINCT nullif("dst_airport", '\N')) AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'dst_airport_id' AS column_name, count(*) AS n_rows, count(*) - count("dst_airport_id") AS n_null, count(DISTINCT "dst_airport_id") AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'codeshare' AS column_name, count(*) AS n_rows, count(*) - count(nullif("codeshare", '\N')) AS n_null, count(DISTINCT nullif("codeshare", '\N')) AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'stops' AS column_name, count(*) AS n_rows, count(*) - count("stops") AS n_null, count(DISTINCT "stops") AS n_distinct FROM routes
UNION ALL SELECT 'routes' AS table_name, 'equipment' AS column_name, count(*) AS n_rows, count(*) - count(nullif("equipment", '\N')) AS n_null, count(DISTINCT nullif("equipment", '\N')) AS n_distinct FROM routes
