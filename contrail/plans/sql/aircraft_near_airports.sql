-- Every (airport, aircraft) pair within 50 km by haversine distance.
WITH d AS (
    SELECT a.iata, s.reg_number,
           2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(a.lat - s.position.lat) / 2), 2)
               + cos(radians(s.position.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.position.lon) / 2), 2)))))
               AS distance_km
    FROM flight_state s CROSS JOIN airport_dimension a
)
SELECT iata, reg_number, distance_km FROM d WHERE distance_km <= 50
