-- Current aircraft per route and flight type.
SELECT dep_iata, arr_iata, type, count(*) AS aircraft
FROM flight_state
WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL
GROUP BY 1, 2, 3
