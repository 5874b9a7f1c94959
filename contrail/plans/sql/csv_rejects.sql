-- Flight CSV lines with a non-empty cell that does not parse, and the first failing column.
WITH checks AS (
    SELECT line_id, source_file, line_no,
           coalesce(lat, '') <> '' AND NOT regexp_full_match(lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad_lat,
           coalesce(lng, '') <> '' AND NOT regexp_full_match(lng, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad_lng,
           coalesce(alt, '') <> '' AND NOT regexp_full_match(alt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad_alt,
           coalesce(dir, '') <> '' AND NOT regexp_full_match(dir, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad_dir,
           coalesce(speed, '') <> '' AND (NOT regexp_full_match(speed, '\s*[+-]?[0-9]+\s*')
                                          OR TRY_CAST(trim(speed, E' \t\n\r\f\v') AS INTEGER) IS NULL) AS bad_speed
    FROM flight_csv
)
SELECT line_id, source_file, line_no,
       CASE WHEN bad_lat THEN 'lat' WHEN bad_lng THEN 'lng' WHEN bad_alt THEN 'alt' WHEN bad_dir THEN 'dir' ELSE 'speed' END AS reason
FROM checks
WHERE bad_lat OR bad_lng OR bad_alt OR bad_dir OR bad_speed
