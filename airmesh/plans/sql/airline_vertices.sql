SELECT DISTINCT airline_id AS id, name FROM airlines WHERE airline_id IS NOT NULL AND name IS NOT NULL
