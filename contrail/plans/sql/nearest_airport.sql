-- For every current aircraft, the nearest listed airport (ties to the smallest code) and its haversine distance.
WITH d AS (
    SELECT s.reg_number, a.iata,
           2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(a.lat - s.position.lat) / 2), 2)
               + cos(radians(s.position.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.position.lon) / 2), 2)))))
               AS distance_km
    FROM flight_state s CROSS JOIN airport_dimension a
)
SELECT reg_number, iata, distance_km
FROM d
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY distance_km, iata) = 1
