SELECT departure_date AS business_date, count(*) AS flights, count(*) FILTER (s.bookings > 0) AS booked_flights,
       sum(s.bookings)::BIGINT AS bookings, sum(revenue)::DECIMAL(18, 2) AS revenue,
       (SELECT count(*) FROM reading WHERE log_date = departure_date) AS weather_rows
FROM flight_sales s
WHERE departure_date + INTERVAL 27 HOUR <= (SELECT clock FROM source_span)
GROUP BY departure_date
