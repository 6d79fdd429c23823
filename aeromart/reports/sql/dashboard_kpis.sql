SELECT count(*) AS flights, count(*) FILTER (s.bookings > 0) AS booked_flights,
       coalesce(sum(s.bookings), 0)::BIGINT AS bookings, coalesce(sum(s.revenue), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT airline_id) AS airlines, count(DISTINCT airplane_id) AS airplanes,
       count(DISTINCT (from_airport, to_airport)) AS routes,
       (SELECT count(DISTINCT airport_id) FROM movement) AS airports,
       sum(s.revenue)::DECIMAL(18, 2)::DOUBLE / nullif(sum(s.bookings), 0) AS revenue_per_booking,
       100 * sum(s.bookings) / nullif(sum(capacity) FILTER (s.bookings > 0), 0) AS load_factor_pct
FROM flight_sales s
