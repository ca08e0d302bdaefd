WITH u AS (SELECT DISTINCT ON (change_id) * FROM route_changes ORDER BY change_id)
SELECT airline_id, count(*) FILTER (WHERE op = 'add') AS n_add, count(*) FILTER (WHERE op = 'update') AS n_update,
       count(*) FILTER (WHERE op = 'drop') AS n_drop, max(changed_at) AS last_changed_at
FROM u WHERE airline_id IS NOT NULL GROUP BY airline_id
