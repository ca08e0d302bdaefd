SELECT DISTINCT ON (change_id) * FROM route_changes ORDER BY change_id
