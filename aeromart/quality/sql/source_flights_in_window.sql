SELECT count(*) AS source_flights_loaded_window
FROM flight
WHERE departure < (SELECT first_day + INTERVAL 3 MONTH FROM source_span)
