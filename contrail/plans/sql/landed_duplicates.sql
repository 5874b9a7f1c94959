-- Topic positions stored more than once.
SELECT partition_id, msg_offset, count(*) AS copies
FROM flight_messages
GROUP BY 1, 2
HAVING count(*) > 1
