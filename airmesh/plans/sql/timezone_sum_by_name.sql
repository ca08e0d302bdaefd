SELECT name AS airport_name, sum(abs(timezone)) AS max_dist FROM airports GROUP BY name
