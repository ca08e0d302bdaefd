SELECT name AS airport_name, abs(timezone) AS abs_timezone FROM airports
