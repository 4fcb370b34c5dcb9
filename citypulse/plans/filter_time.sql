-- Feed rows of [2029-04-03 08:00, 09:00).
SELECT * FROM pings WHERE ts >= TIMESTAMP '2029-04-03 08:00:00' AND ts < TIMESTAMP '2029-04-03 09:00:00'
