SELECT flight_id, strftime(departure, '%Y%m%d')::INT AS departure_date_key, airline_id,
       from_airport AS from_airport_id, to_airport AS to_airport_id, fare.* EXCLUDE (flight_id)
FROM loaded_flight JOIN fare USING (flight_id)
