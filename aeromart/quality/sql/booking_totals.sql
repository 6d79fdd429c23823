SELECT count(DISTINCT flight_id) AS dw_booking_flight_rows, nullif(count(*), 0) AS dw_total_bookings,
       sum(price)::DECIMAL(18, 2) AS dw_total_revenue
FROM ticket
WHERE departure < (SELECT first_day + INTERVAL 3 MONTH FROM source_span)
