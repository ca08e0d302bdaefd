SELECT id, name, city, country, iata, icao, latitude, longitude, altitude, timezone, dst, tz, ztype, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    name ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, iata ASC NULLS LAST, icao ASC NULLS LAST,
    latitude ASC NULLS LAST, longitude ASC NULLS LAST, altitude ASC NULLS LAST, timezone ASC NULLS LAST,
    dst ASC NULLS LAST, tz ASC NULLS LAST, ztype ASC NULLS LAST, source ASC NULLS LAST) AS rn
  FROM airports) AS t
WHERE rn = 1
