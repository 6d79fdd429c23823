SELECT f.flight_id, f.to_airport AS via_airport_id, count(onward.flight_id) AS connections,
       min(onward.departure) AS first_onward_departure
FROM loaded_flight f
LEFT JOIN loaded_flight onward
    ON onward.airline_id = f.airline_id AND onward.from_airport = f.to_airport
   AND onward.to_airport <> f.from_airport AND onward.flight_id <> f.flight_id
   AND onward.departure BETWEEN f.arrival + INTERVAL 45 MINUTE AND f.arrival + INTERVAL 240 MINUTE
GROUP BY f.flight_id, f.to_airport
