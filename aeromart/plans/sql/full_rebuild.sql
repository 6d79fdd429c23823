SELECT strftime(day, '%Y%m%d')::INT AS date_key, count(flight_id) AS flights,
       count(*) FILTER (s.bookings > 0) AS booked_flights, coalesce(sum(s.bookings), 0)::BIGINT AS bookings,
       coalesce(sum(s.revenue), 0)::DECIMAL(18, 2) AS revenue,
       (SELECT count(*) FROM loaded_flight WHERE arrival_date = day) AS arrival_flights,
       (SELECT count(DISTINCT airport_id) FROM movement WHERE instant::DATE = day) AS active_airports,
       (SELECT count(*) FROM reading WHERE log_date = day AND log_date IN (FROM departure_day)) AS weather_rows
FROM calendar_day LEFT JOIN flight_sales s ON departure_date = day
GROUP BY day
