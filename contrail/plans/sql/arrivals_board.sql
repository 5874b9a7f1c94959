-- Per listed arrival airport, the ten nearest inbound aircraft, ties by registration.
WITH d AS (
    SELECT s.arr_iata, s.reg_number,
           2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(a.lat - s.position.lat) / 2), 2)
               + cos(radians(s.position.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - s.position.lon) / 2), 2)))))
               AS distance_km
    FROM flight_state s JOIN airport_dimension a ON a.iata = s.arr_iata
)
SELECT arr_iata, reg_number,
       CAST(row_number() OVER (PARTITION BY arr_iata ORDER BY distance_km, reg_number) AS INTEGER) AS rank,
       distance_km
FROM d
QUALIFY rank <= 10
