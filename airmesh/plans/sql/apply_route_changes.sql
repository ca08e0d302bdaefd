WITH u AS (SELECT DISTINCT ON (change_id) * FROM route_changes ORDER BY change_id),
k AS (SELECT * FROM u WHERE airline_id IS NOT NULL AND src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL ),
d AS (SELECT *, row_number() OVER (PARTITION BY airline_id, src_airport_id, dst_airport_id
                                   ORDER BY changed_at DESC, change_id DESC) AS rn FROM k)
SELECT airline_id, src_airport_id, dst_airport_id, op <> 'drop' AS present, change_id AS last_change_id, changed_at,
       CASE WHEN op <> 'drop' THEN codeshare END AS codeshare, CASE WHEN op <> 'drop' THEN stops END AS stops,
       CASE WHEN op <> 'drop' THEN equipment END AS equipment
FROM d WHERE rn = 1
