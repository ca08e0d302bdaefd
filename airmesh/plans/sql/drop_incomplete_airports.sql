SELECT * FROM airports
WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND iata IS NOT NULL
  AND icao IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND altitude IS NOT NULL
  AND timezone IS NOT NULL AND dst IS NOT NULL AND tz IS NOT NULL AND ztype IS NOT NULL AND source IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(timezone)
