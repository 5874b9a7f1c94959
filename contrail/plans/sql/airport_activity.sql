-- Per airport code in the state: aircraft departing and arriving, with name and country.
WITH roles AS (
    SELECT dep_iata AS iata, 1 AS d, 0 AS a FROM flight_state WHERE dep_iata IS NOT NULL
    UNION ALL
    SELECT arr_iata, 0, 1 FROM flight_state WHERE arr_iata IS NOT NULL
), counts AS (
    SELECT iata, CAST(sum(d) AS BIGINT) AS departing, CAST(sum(a) AS BIGINT) AS arriving FROM roles GROUP BY 1
)
SELECT c.iata, a.Name, a.country_code, c.departing, c.arriving
FROM counts c LEFT JOIN airport_dimension a ON a.iata = c.iata
