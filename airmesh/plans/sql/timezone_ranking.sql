SELECT row_number() OVER (ORDER BY max_dist DESC NULLS LAST, airport_name ASC NULLS LAST) AS position,
       airport_name, max_dist
FROM (SELECT name AS airport_name, sum(abs(timezone)) AS max_dist FROM airports GROUP BY name) AS t
