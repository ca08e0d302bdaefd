SELECT DISTINCT id, name, country FROM airports WHERE name IS NOT NULL AND country IS NOT NULL
