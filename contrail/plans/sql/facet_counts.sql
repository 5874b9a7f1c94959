-- Top ten values per keyword field by aircraft count, ties by value.
WITH pairs AS (
    SELECT 'type' AS field, type AS value FROM flight_state
    UNION ALL SELECT 'status', status FROM flight_state
    UNION ALL SELECT 'airline_iata', airline_iata FROM flight_state
    UNION ALL SELECT 'aircraft_icao', aircraft_icao FROM flight_state
    UNION ALL SELECT 'dep_iata', dep_iata FROM flight_state
    UNION ALL SELECT 'arr_iata', arr_iata FROM flight_state
), counts AS (
    SELECT field, value, count(*) AS aircraft FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT field, value, aircraft,
       CAST(row_number() OVER (PARTITION BY field ORDER BY aircraft DESC, value COLLATE "C") AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
