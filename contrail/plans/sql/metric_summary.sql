-- Altitude (NaN left out) and speed statistics per flight type.
SELECT type,
       count(CASE WHEN NOT isnan(alt) THEN alt END) AS alt_count,
       min(CASE WHEN NOT isnan(alt) THEN CAST(alt AS DOUBLE) END) AS alt_min,
       max(CASE WHEN NOT isnan(alt) THEN CAST(alt AS DOUBLE) END) AS alt_max,
       avg(CASE WHEN NOT isnan(alt) THEN CAST(alt AS DOUBLE) END) AS alt_mean,
       count(speed) AS speed_count, min(speed) AS speed_min, max(speed) AS speed_max,
       avg(CAST(speed AS DOUBLE)) AS speed_mean
FROM flight_state
GROUP BY type
