-- Aircraft per 2-degree cell in the box lat -50..50, lon 150..180 and -180..-150.
SELECT CAST(floor(position.lat / 2) AS BIGINT) AS cell_lat,
       CAST(floor(position.lon / 2) AS BIGINT) AS cell_lon,
       count(*) AS aircraft
FROM flight_state
WHERE position.lat BETWEEN -50 AND 50 AND (position.lon >= 150 OR position.lon <= -150)
GROUP BY 1, 2
