-- Per departure country, current flights by type.
SELECT a.country_code,
       count(*) FILTER (WHERE s.type = 'Domestic') AS domestic,
       count(*) FILTER (WHERE s.type = 'International') AS international,
       count(*) FILTER (WHERE s.type = 'Unknown') AS unknown
FROM flight_state s JOIN airport_dimension a ON a.iata = s.dep_iata
WHERE a.country_code IS NOT NULL AND a.country_code <> ''
GROUP BY 1
