-- International flights en route or landed at 9,000-12,000 m and 700-950 km/h.
SELECT * FROM flight_state
WHERE type = 'International' AND status IN ('en-route', 'landed')
  AND alt IS NOT NULL AND NOT isnan(alt) AND alt BETWEEN 9000 AND 12000
  AND speed BETWEEN 700 AND 950
