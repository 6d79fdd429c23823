WITH initial AS (
    SELECT (first_day + INTERVAL 3 MONTH)::DATE - 1 AS mark FROM source_span
)
SELECT mark AS last_loaded_date, count(s.flight_id) AS dw_flights,
       min(s.departure) AS dw_min_departure, max(s.departure) AS dw_max_departure,
       count(*) AS source_flights_loaded_window, count(*) - count(s.flight_id) AS missing_flights_in_loaded_window,
       count(*) FILTER (bookings > 0) AS dw_booking_flight_rows,
       (sum(bookings) FILTER (bookings > 0))::BIGINT AS dw_total_bookings,
       (sum(revenue) FILTER (bookings > 0))::DECIMAL(18, 2) AS dw_total_revenue,
       count(*) = count(s.flight_id) AS passed
FROM flight f JOIN initial ON f.departure::DATE <= mark LEFT JOIN flight_sales s ON s.flight_id = f.flight_id
GROUP BY mark
