-- One usable airport row per exact IATA code, the last in the file.
WITH typed AS (
    SELECT row_no, iata, country_code, Name,
           CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(lat, E' \t\n\r\f\v') AS DOUBLE) END AS lat_v,
           CASE WHEN regexp_full_match(lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(lon, E' \t\n\r\f\v') AS DOUBLE) END AS lon_v
    FROM airports
), usable AS (
    SELECT * FROM typed
    WHERE iata IS NOT NULL AND lat_v IS NOT NULL AND lon_v IS NOT NULL AND isfinite(lat_v) AND isfinite(lon_v)
)
SELECT iata, country_code, Name, lat_v AS lat, lon_v AS lon, row_no
FROM usable
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY row_no DESC) = 1
