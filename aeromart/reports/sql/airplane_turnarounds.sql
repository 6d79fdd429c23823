SELECT flight_id, airplane_id, lag(flight_id) OVER history AS previous_flight_id,
       date_sub('minute', lag(arrival) OVER history, departure) AS ground_minutes,
       CASE WHEN departure < lag(arrival) OVER history THEN 'overlap'
            WHEN from_airport <> lag(to_airport) OVER history THEN 'repositioned'
            ELSE 'turnaround' END AS link
FROM loaded_flight
WINDOW history AS (PARTITION BY airplane_id ORDER BY departure, flight_id)
QUALIFY previous_flight_id IS NOT NULL
