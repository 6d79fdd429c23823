WITH airport_day AS (
    SELECT from_airport, unnest((SELECT list(day) FROM departure_day)) AS departure_date
    FROM (SELECT DISTINCT from_airport FROM loaded_flight)
),
usual AS (
    SELECT from_airport AS airport_id, departure_date AS business_date, count(booking_id) AS bookings,
           median(count(booking_id)) OVER (PARTITION BY from_airport, isodow(departure_date)) AS expected
    FROM airport_day LEFT JOIN ticket USING (from_airport, departure_date)
    GROUP BY from_airport, departure_date
)
SELECT *, 0.6745 * (bookings - expected) / nullif(median(abs(bookings - expected)) OVER (PARTITION BY airport_id), 0)
           AS score,
       coalesce(abs(score) > 3.5, false) AS anomalous
FROM usual
