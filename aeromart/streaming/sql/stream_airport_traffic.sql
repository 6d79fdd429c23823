SELECT airport_id, date_trunc('hour', instant) AS hour_start,
       count(*) FILTER (side = 'departure') AS departure_flights, count(*) FILTER (side = 'arrival') AS arrival_flights
FROM movement
GROUP BY ALL
