-- Airport rows whose latitude or longitude is missing or not a finite decimal number.
WITH typed AS (
    SELECT row_no, iata,
           CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(lat, E' \t\n\r\f\v') AS DOUBLE) END AS lat_v,
           CASE WHEN regexp_full_match(lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(lon, E' \t\n\r\f\v') AS DOUBLE) END AS lon_v
    FROM airports
)
SELECT row_no, iata,
       CASE WHEN lat_v IS NULL OR NOT isfinite(lat_v) THEN 'bad_lat' ELSE 'bad_lon' END AS reason
FROM typed
WHERE lat_v IS NULL OR NOT isfinite(lat_v) OR lon_v IS NULL OR NOT isfinite(lon_v)
