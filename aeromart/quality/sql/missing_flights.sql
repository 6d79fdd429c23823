SELECT count(*) AS missing_flights_in_loaded_window
FROM flight ANTI JOIN loaded_flight USING (flight_id)
WHERE departure < (SELECT first_day + INTERVAL 3 MONTH FROM source_span)
