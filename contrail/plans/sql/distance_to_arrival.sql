-- Haversine distance from each aircraft to its listed arrival airport.
SELECT s.reg_number, s.arr_iata,
       2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(a.lat - s.position.lat) / 2), 2)
           + cos(radians(s.position.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.position.lon) / 2), 2)))))
           AS distance_km
FROM flight_state s JOIN airport_dimension a ON a.iata = s.arr_iata
