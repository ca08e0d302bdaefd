WITH u AS (SELECT DISTINCT ON (change_id) * FROM route_changes ORDER BY change_id)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, op, count(*) AS n_changes,
       count(*) FILTER (WHERE received_at - changed_at > INTERVAL 24 HOURS) AS n_late
FROM u GROUP BY 1, 2
