SELECT (30 * floor(duration_minutes / 30))::INT AS band_start_minutes, count(*) AS flights,
       count(*) FILTER (arrival_date > departure_date) AS overnight_flights,
       sum(bookings)::BIGINT AS bookings, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM flight_sales
GROUP BY band_start_minutes
