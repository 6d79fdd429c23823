WITH affected AS (
    SELECT flight_id FROM booking_correction
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, correction_id DESC) = 1
    UNION
    SELECT flight_id FROM booking SEMI JOIN booking_correction USING (booking_id)
),
earlier AS (
    SELECT flight_id, count(price) AS bookings, coalesce(sum(price), 0) AS revenue
    FROM affected LEFT JOIN booking USING (flight_id) GROUP BY flight_id
),
later AS (
    SELECT flight_id, count(price) AS bookings, coalesce(sum(price), 0) AS revenue
    FROM affected LEFT JOIN corrected_booking USING (flight_id) GROUP BY flight_id
)
SELECT flight_id, later.bookings, later.revenue::DECIMAL(18, 2) AS revenue,
       later.bookings - earlier.bookings AS booking_change,
       (later.revenue - earlier.revenue)::DECIMAL(18, 2) AS revenue_change
FROM later JOIN earlier USING (flight_id)
