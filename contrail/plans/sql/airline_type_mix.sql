-- Current aircraft per airline by flight type.
SELECT airline_iata,
       count(*) FILTER (WHERE type = 'Domestic') AS domestic,
       count(*) FILTER (WHERE type = 'International') AS international,
       count(*) FILTER (WHERE type = 'Unknown') AS unknown
FROM flight_state
WHERE airline_iata IS NOT NULL
GROUP BY 1
