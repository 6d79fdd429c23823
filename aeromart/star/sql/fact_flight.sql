SELECT flight_id, flightno, strftime(departure, '%Y%m%d')::INT AS departure_date_key,
       strftime(arrival, '%Y%m%d')::INT AS arrival_date_key, airline_id, airplane_id,
       from_airport AS from_airport_id, to_airport AS to_airport_id,
       departure AS departure_datetime, arrival AS arrival_datetime, duration_minutes, capacity, 1 AS flight_count
FROM loaded_flight
