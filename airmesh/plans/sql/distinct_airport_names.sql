SELECT DISTINCT id AS airport_id, name AS airport_name FROM airports
