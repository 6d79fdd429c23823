SELECT p.type_id, type_identifier, count(DISTINCT p.airplane_id) AS airplanes,
       count(*) FILTER (flight_id IS NULL) AS idle_airplanes, count(flight_id) AS flights,
       count(DISTINCT (p.airplane_id, departure_date)) FILTER (flight_id IS NOT NULL) AS airplane_days,
       sum(greatest(duration_minutes, 0))::BIGINT AS flown_minutes,
       coalesce(sum(bookings), 0)::BIGINT AS bookings, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM airplane p
LEFT JOIN airplane_type t ON t.type_id = p.type_id
LEFT JOIN flight_sales s ON s.airplane_id = p.airplane_id
GROUP BY p.type_id, type_identifier
