WITH u AS (SELECT DISTINCT ON (change_id) * FROM route_changes ORDER BY change_id),
k AS (SELECT *, row_number() OVER (PARTITION BY airline_id, src_airport_id, dst_airport_id, changed_at ORDER BY change_id DESC) AS rn
      FROM u WHERE airline_id IS NOT NULL AND src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY airline_id, src_airport_id, dst_airport_id ORDER BY changed_at) AS valid_to
      FROM k WHERE rn = 1)
SELECT airline_id, src_airport_id, dst_airport_id, changed_at AS valid_from, valid_to, change_id, codeshare, stops, equipment
FROM h WHERE op <> 'drop'
