SELECT count(*) AS dw_flights, min(departure) AS dw_min_departure, max(departure) AS dw_max_departure
FROM loaded_flight
WHERE departure < (SELECT first_day + INTERVAL 3 MONTH FROM source_span)
