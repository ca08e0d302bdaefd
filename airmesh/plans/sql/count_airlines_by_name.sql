WITH la AS (
  SELECT airline_id, min(name) AS name FROM airlines
  WHERE airline_id IS NOT NULL AND name IS NOT NULL GROUP BY airline_id)
SELECT count(*) AS n FROM la WHERE name = 'Airways International'
