-- Per airline: aircraft, aircraft types, aircraft en route, mean altitude (NaN left out).
SELECT airline_iata, count(*) AS aircraft, count(DISTINCT aircraft_icao) AS types,
       count(*) FILTER (WHERE status = 'en-route') AS en_route,
       avg(CASE WHEN NOT isnan(alt) THEN CAST(alt AS DOUBLE) END) AS mean_alt
FROM flight_state
WHERE airline_iata IS NOT NULL
GROUP BY 1
