SELECT departure::DATE AS missing_departure_date, count(*) AS missing_flights
FROM flight
WHERE received_at >= departure::DATE + INTERVAL 27 HOUR OR flight_id NOT IN (SELECT flight_id FROM loaded_flight)
GROUP BY ALL
