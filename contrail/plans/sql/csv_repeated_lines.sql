-- Groups of CSV lines with all 19 cells equal (null equal to null).
SELECT min(line_id) AS line_id, count(*) AS copies
FROM flight_csv
GROUP BY hex, reg_number, flag, lat, lng, alt, dir, speed, flight_number, flight_icao, flight_iata,
         dep_icao, dep_iata, arr_icao, arr_iata, airline_icao, airline_iata, aircraft_icao, status
HAVING count(*) >= 2
